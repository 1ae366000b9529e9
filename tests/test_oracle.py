"""Every exactly-defined query against its DuckDB statement, on small and on odd data.

The odd tables repeat rows and keys and carry nulls everywhere the schema allows.
"""

import pytest

from telemetry_engine.plans import  storage, topic
from tests.compare import duck, mismatches

AS_OF = "2025-04-01T00:00:00"
GROUP = "bronze-writer"


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.001": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


def test_silver_partitioned_by_date(spark, cons):
    root, con = cons["odd"]
    assert mismatches(storage.silver_partitioned_by_date(spark, root), con, storage.SILVER_BY_DATE_SQL) == []
