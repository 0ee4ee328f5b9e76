"""Geography tables and the assignment of departments to workers."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import geography
from tallymill.sources.tables import read_table


def geo_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province with its department."""
    return geography.provinces(read_table(spark, data_dir, "geo_files"))


def geo_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district with its province, department and the code used for acta lookups."""
    return geography.with_code_forms(
        geography.districts(read_table(spark, data_dir, "geo_files"))
    )


def geo_polling_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polling place with its district, province and department."""
    geo_files = read_table(spark, data_dir, "geo_files")
    return geography.polling_places(geo_files, geography.districts(geo_files))


def district_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by district count, a proxy for crawl workload."""
    return geography.department_weights(read_table(spark, data_dir, "geo_files"))


def worker_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's arguments with defaults applied, validation status and departments."""
    return geography.assignments(
        read_table(spark, data_dir, "worker_launches"),
        geography.departments(read_table(spark, data_dir, "geo_files")),
    )
