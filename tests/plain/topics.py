"""Pure-Python reference implementations of the topic, tally and consumer group queries."""

from itertools import pairwise

from tests.plain.values import as_integer, group_by, select_fields, table

PARTITION_KEY = ("topic", "partition_no")
POSITION_KEY = ("group_id", *PARTITION_KEY)
RECORD_KEY = (*PARTITION_KEY, "offset_no")


def shown(value):
    return "null" if value is None else value


def read_all_logs(folder):
    return table(folder, "shop_event_log") + table(folder, "tally_log")


def tallies(folder):
    for row in table(folder, "tally_log"):
        fields = dict(
            p.split("=", 1) for p in (row["msg_value"] or "").split(" ") if "=" in p
        )
        yield row | dict(
            mesa=fields.get("mesa") or None, votos=as_integer(fields.get("votos"))
        )


def tally_topic_consume(folder):
    for row in tallies(folder):
        message = select_fields(
            row, "partition_no", "offset_no", "msg_key", "msg_value"
        )
        line = "Partition:{} | Offset:{} | {} | {}".format(
            *map(shown, message.values())
        )
        yield message | select_fields(row, "topic", "mesa", "votos") | {"line": line}


def stream_tally_totals(folder):
    reports = [
        row for row in tallies(folder) if None not in (row["mesa"], row["votos"])
    ]
    reports.sort(
        key=lambda row: (row["appended_at"], row["partition_no"], row["offset_no"])
    )
    for rows in group_by(reports, "topic", "msg_key").values():
        latest = {row["mesa"]: row["votos"] for row in rows}
        metrics = dict(
            mesas=len(latest), votos=sum(latest.values()), reportes=len(rows)
        )
        yield select_fields(rows[0], "topic", "msg_key") | metrics


def topic_partition_stats(folder):
    rows_by_partition = group_by(read_all_logs(folder), *PARTITION_KEY)
    rows_by_key = group_by(read_all_logs(folder), "topic", "msg_key")
    for (topic, partition, key), rows in group_by(
        read_all_logs(folder), *PARTITION_KEY, "msg_key"
    ).items():
        yield select_fields(rows[0], *PARTITION_KEY, "msg_key") | dict(
            messages=len(rows),
            null_values=sum(row["msg_value"] is None for row in rows),
            first_offset=min(row["offset_no"] for row in rows),
            last_offset=max(row["offset_no"] for row in rows),
            partition_share=len(rows) / len(rows_by_partition[topic, partition]),
            key_partitions=len(group_by(rows_by_key[topic, key], "partition_no")),
        )


def topic_head(folder):
    for source in ("shop_event_log", "tally_log"):
        for rows in group_by(table(folder, source), "topic").values():
            rows.sort(key=lambda row: (row["partition_no"], row["offset_no"]))
            for seq, row in enumerate(rows[:6], 1):
                yield select_fields(row, *RECORD_KEY, "msg_key", "msg_value") | dict(
                    source=source, seq=seq
                )


def topic_offset_gaps(folder):
    for rows in group_by(read_all_logs(folder), *PARTITION_KEY).values():
        for low, high in pairwise(sorted(row["offset_no"] for row in rows)):
            if gap := range(low + 1, high):
                gap_stats = dict(
                    first_missing=gap[0], last_missing=gap[-1], missing=len(gap)
                )
                yield select_fields(rows[0], *PARTITION_KEY) | gap_stats


def group_commits(folder):
    commits = (
        row
        for row in table(folder, "group_commits")
        if row["committed_offset"] is not None
    )
    sorted_commits = sorted(
        commits, key=lambda row: (row["committed_at"], row["committed_offset"])
    )
    return group_by(sorted_commits, *POSITION_KEY)


def _iter_consumer_positions(folder, log):
    positions = {
        key: rows[-1]["committed_offset"] for key, rows in group_commits(folder).items()
    }
    partitions = group_by(log, *PARTITION_KEY)
    subscribed = {
        (key[0], *tp) for key in positions for tp in partitions if tp[0] == key[1]
    }
    for key in subscribed | set(positions):
        position, offsets = positions.get(key), [
            row["offset_no"] for row in partitions[key[1:]]
        ]
        unread = [
            offset for offset in offsets if position is None or offset >= position
        ]
        yield dict(zip(POSITION_KEY, key, strict=True)), position, offsets, unread


def _compute_lag(offsets, position):
    end = max(offsets) + 1 if offsets else None
    return dict(
        log_end_offset=end,
        offset_lag=None if None in (end, position) else end - position,
    )


def consumer_group_lag(folder):
    for key, position, offsets, unread in _iter_consumer_positions(
        folder, read_all_logs(folder)
    ):
        yield key | _compute_lag(offsets, position) | dict(
            current_offset=position, unread=len(unread)
        )


def consumer_group_resume(folder):
    for key, position, _, unread in _iter_consumer_positions(
        folder, table(folder, "tally_log")
    ):
        if unread:
            offset_range = dict(first_offset=min(unread), new_offset=max(unread) + 1)
            yield key | offset_range | dict(
                resumed_from=position, delivered=len(unread)
            )


def consumer_lag_history(folder):
    partitions = group_by(read_all_logs(folder), *PARTITION_KEY)
    for key, commits in group_commits(folder).items():
        previous_offset = None
        for time, commit in {row["committed_at"]: row for row in commits}.items():
            offset = commit["committed_offset"]
            log_offsets = [
                row["offset_no"]
                for row in partitions[key[1:]]
                if row["appended_at"] <= time
            ]
            rewound = previous_offset is not None and offset < previous_offset
            yield commit | _compute_lag(log_offsets, offset) | {"rewound": rewound}
            previous_offset = offset
