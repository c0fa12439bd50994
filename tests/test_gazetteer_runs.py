"""The gazetteer enriched run by run, on small made-up registers and map pages."""

import json

import pytest
from postflow.operators import gazetteer as gz

PAGES = "platform string, kind string, request_key string, batch_id long, http_status int, payload string"
STREET = "street string, area string"


@pytest.fixture
def land(spark, tmp_path):
    """Write the tables of map pages ``(batch_id, streets)`` and return their folder."""
    def write(name, pages):
        rows = [("osm", "ways", "Norte", b, 200, json.dumps({"elements": [{"tags": {"name": s}} for s in streets]})) for b, streets in pages]
        tables = {
            "api_pages": (rows, PAGES), "area_aliases": ([("Norte", "NORTE")], "osm_name string, area string"),
            "postal_register": ([], ", ".join(f"{c} string" for c in ("art_tipo", "pri_prep", "art_titulo", "seg_prep", "art_desig", "cp4", "cp3"))),
            "postcode_map": ([], "postal_code long, municipality string, parish string"),
            "postcode_fixes": ([], "postal_code long, area string"), "street_additions": ([("Rua Sé", "NORTE"), ("Largo", "")], STREET),
        }
        for table, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    return write


def test_each_run_changes_what_one_enrichment_would(spark):
    seed = spark.createDataFrame([("Rua Sé", "A"), ("Rua Sé", None)], STREET)
    runs = {3: [("RUA SE", "A"), ("Beco", "A")], 1: [("Rua Sê", "A"), ("beco", "A")], 2: [("beco", "A"), ("rua se", None)]}
    found = spark.createDataFrame([(b, *p) for b, pairs in runs.items() for p in pairs], "batch_id long, " + STREET)
    changes = gz.enrich_by_run(seed, found).cache()
    assert {tuple(r) for r in changes.collect()} == {(1, "beco", "A"), (3, "Beco", "A"), (3, "RUA SE", "A")}
    base = seed
    for b in sorted(runs):
        base = gz.enrich(base, spark.createDataFrame(runs[b], STREET))
        assert sorted(map(str, gz.enrich(seed, changes.where(f"batch_id <= {b}")).collect())) == sorted(map(str, base.collect()))
