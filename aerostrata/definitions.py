"""Reference DuckDB queries that define each job's expected output from the input tables.

Each definition lives in ``sql/<job>.sql`` next to the job's module. The queries favour clarity
over performance, using cross joins where needed. They serve as test oracles; no job runs them.
"""

from importlib.resources import files

_PACKAGE_ROOT = files("aerostrata")
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (_PACKAGE_ROOT / package / "sql").iterdir()
}
SQL_JOB_NAMES = sorted(_SQL_FILES)


def load_sql_definition(job_name: str) -> str:
    """Return a job's reference query as one statement, prefixed with the shared ``terms.sql``.

    Tables are referenced by their file names.
    """
    shared_sql = (_PACKAGE_ROOT / "layers" / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{_SQL_FILES[job_name].read_text(encoding='utf-8')})"
