"""Small test corpora. All words, toxic terms and credentials are synthetic."""

import random

from tests.comparing import rows_of

SYLLABLES = "ba ce di fo gu ha je ki lo mu ñe pö ra su ti".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00",
    "one two",
    "a\x00 a\x00\x00 a",
    "no\xa0break wide\x1cspaces\x85 here   　 too",
    "ÉCOLE école école İstanbul ΟΔΟΣ ß 漢字 😀😀 ́",
    "It's  we'll,  they'RE 'll ' s 1,234.5 a.b,c.. \n\n \n  end  ",
    "a<|endoftext|>  <|endoftext|><|startoftext|> b <|ENDOFTEXT|> <|endoftext",
    "echo " * 400,
    "ab" * 3000,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    row count score kept marks shard slot number position sequence_no findings salt part spans
    n_words n_tokens words toxic votes length ids piece component_id item_id
""".split()


def generate_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng, text, num_edits):
    """Apply ``num_edits`` random edits, each replacing, deleting or duplicating a word."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[rng.choice(VOCABULARY)], [], [words[index]] * 2]
        )
    return " ".join(words)


def assign_random_ids(texts, seed=0):
    """Key the texts by unique, unordered random ids, which may be negative or exceed 32 bits."""
    ids = random.Random(seed).sample(range(-(2**40), 2**40), len(texts))
    return dict(zip(ids, texts, strict=True))


def make_mixed_corpus(seed=1):
    """Build a corpus of edge cases, a long text, exact and near duplicates, and shared passages."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    original = generate_text(rng, 200)
    long_text = generate_text(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 5,
        f"{long_text} {passage}",
        long_text[-3000:],
    ]
    texts += [f"{original}\n{original}", original.upper(), original.replace(" ", "\t ")]
    texts += [
        apply_random_edits(rng, original, num_edits) for num_edits in range(1, 20)
    ]
    for _ in range(40):
        texts.append(generate_text(rng, rng.randrange(120)))
        texts.append(
            f"{generate_text(rng, rng.randrange(40))} {passage}\n{generate_text(rng, 9)}"
        )
    return assign_random_ids(texts, seed)


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def make_dirty_docs_df(spark, texts):
    """Build a DataFrame of the texts plus duplicate rows and ids, nulls and conflicting columns."""
    rows = list(texts.items())
    rows += rows[-3:] + [(rows[-1][0], None), (None, rows[-1][1]), (None, None)]
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    padded_rows = [
        (*row, *[None if i % 2 else "x"] * len(CONFLICTING_COLUMNS))
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        padded_rows, f"doc_id long, text string, {extra_schema}"
    )


def collect_by_id(df):
    rows = rows_of(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id is repeated"
    return rows_by_id


def get_spans(row):
    return [(span["start"], span["end"]) for span in row["spans"]]
