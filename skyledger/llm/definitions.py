"""Reference queries that define the expected output of some jobs, in plain DuckDB SQL over a view of the documents."""

from importlib.resources import files

REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text(encoding="utf-8")
BACKOFF_SCORES_SQL = (files(__package__) / "sql" / "backoff_scores.sql").read_text(
    encoding="utf-8"
)
