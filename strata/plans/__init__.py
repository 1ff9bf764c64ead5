"""End-to-end batch jobs.  Each public job takes ``(spark, data_dir)``."""

from importlib import resources


def sql_text(name: str) -> str:
    """Text of the expected-result SQL file ``<name>.sql`` kept beside the jobs.

    Each file states in DuckDB SQL what a job returns over the input tables
    registered as views under their own names; tests compare the job with it.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
