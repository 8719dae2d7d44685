"""Jobs whose answer SQL can state, compared with that SQL run by DuckDB."""

import duckdb
import pytest

from feedlens.operators import lookup as K
from feedlens.plans import catalog as C
from tests.conftest import data_dir

CASES = [
    (C.lookup_export, K.USABLE_LOOKUP_SQL),
    (C.lookup_validation, K.LOOKUP_PROBLEMS_SQL),
    (C.dedupe_lookup, K.DEDUPE_LOOKUP_SQL),
    (C.lookup_conflicts, K.LOOKUP_CONFLICTS_SQL),
    (C.documents_top_languages, C.DOCUMENTS_TOP_LANGUAGES_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    for table in ("language_names", "documents"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    names, expected = _duck(folder, sql)
    got = job(spark, folder)
    assert got.columns == names
    assert sorted(map(_norm, (tuple(r) for r in got.collect())), key=repr) == sorted(map(_norm, expected), key=repr)
