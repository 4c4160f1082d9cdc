"""The contract mart on three made-up lanes: contracted, unused and uncontracted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DecimalType

from lanewise.plans import marts
from lanewise.sources.schemas import schema_of

AS_OF = dt.date(2024, 12, 31)


def frame(spark, table, rows):
    schema = schema_of(table)

    def value(field, row):
        found = row.get(field.name)
        return Decimal(found) if found is not None and isinstance(field.dataType, DecimalType) else found

    assert all(name in schema.names for row in rows for name in row)
    return spark.createDataFrame([tuple(value(field, row) for field in schema) for row in rows], schema)


def test_contracted_unused_and_uncontracted_lanes(spark):
    contract = {"report_date": "20241230", "status": "Active", "origin_site": "S1", "carrier_id": "C", "service": "TL",
                "rate_code": "A1", "allocation_type": "Weekly", "allocation_profile": "P"}
    tariffs = frame(spark, "tariffs", [
        contract | {"origin_zone": "Z1", "dest_code": "100", "award": 10.0},
        contract | {"origin_zone": "Z1", "dest_code": "200", "award": 5.0, "rate_code": "B1"}])
    load = {"event_type": "TENDACC", "event_at": dt.datetime(2024, 12, 1), "goods_issue": dt.date(2024, 12, 2),
            "carrier_id": "C", "service": "TL", "origin_zone": "Z1", "total": 50}
    tenders = frame(spark, "tenders", [
        load | {"load_id": "1", "ship_to": "100", "weekly_award": 10.0, "auction": "YES"},
        load | {"load_id": "2", "ship_to": "100", "weekly_award": 10.0},
        load | {"load_id": "3", "ship_to": "300", "weekly_award": 0.0}])
    rows = marts.contract_vs_actual_mart(tariffs, tenders, AS_OF).collect()
    found = {r.lane: (r.coverage, r.schedule_class, r.shipped_loads, r.auction_share, r.annual_award, r.annual_actual_award) for r in rows}
    assert len(rows) == 3
    assert found == {
        "Z1-100": ("contracted", "A", 2, 0.5, 520, 520),
        "Z1-200": ("unused_contract", "B/C", None, None, 260, None),
        "Z1-300": ("uncontracted", None, 1, 0, None, 0)}
