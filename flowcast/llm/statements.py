"""What some jobs return, stated a second time in DuckDB SQL so that tests can compare the two."""

from importlib import resources


def load_sql(job: str) -> str:
    """The SQL in ``sql/<job>.sql``, which expects the input tables under their own names."""
    return resources.files(__package__).joinpath("sql", f"{job}.sql").read_text()
