"""Declared schemas of the freight source tables.

Inputs are read with these schemas rather than inferred ones, so a missing or
retyped column fails at the scan and ids keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_MONEY = "decimal(18,2)"
_TS = "timestamp_ntz"

SHIPMENT_EVENTS = f"""
shipment_id string, child_shipment_id string, order_id string, purchase_order string, stage int,
event_type string, event_at {_TS}, recorded_at {_TS}, carrier_id string, carrier_name string,
service string, ship_point string, origin_zone string, origin_zone_name string, ship_to string,
ship_to_name string, sold_to_name string, dest_city string, dest_state string, dest_postal string,
dest_country string, freight_code string, ship_condition string, status string, business_unit string,
distance double, measurable string, profile string, reason_bucket string, reason_source string,
delay_code string, delay_reason string, delay_category string, loading_status string, auction string,
live_or_drop string, on_time int, late int, customer_fault int, carrier_fault int, ship_date string,
ship_time string, ordered_at {_TS}, scheduled_at {_TS}, tendered_at {_TS}, ready_at {_TS},
load_end_at {_TS}, planned_end {_TS}, first_appt {_TS}, last_appt {_TS}, requested_to {_TS},
original_requested_to {_TS}, arrived_at {_TS}
"""

TENDERS = f"""
load_id string, event_type string, event_at {_TS}, goods_issue date, carrier_id string,
carrier_name string, service string, mode string, schedule string, origin_site string,
origin_zone string, dest_site string, dest_zone string, ship_to string, postal string,
final_stop_postal string, weekly_award double, daily_award double, total {_MONEY},
linehaul {_MONEY}, fuel {_MONEY}, accessorial {_MONEY}, auction_premium {_MONEY},
carrier_mix {_MONEY}, unsourced {_MONEY}, auction string,
bu01_units double, bu02_units double, bu03_units double, bu04_units double, bu05_units double,
bu06_units double, bu07_units double, bu08_units double, bu09_units double, bu10_units double,
bu11_units double, bu12_units double, bu13_units double,
customer string, level3_name string, level5_name string, level12_name string
"""

CHARGES = f"""
charge_id string, shipment_id string, delivery_id string, carrier_id string, carrier_name string,
charge_code string, charge_reason string, charge_kind string, origin_zone string, dest_country string,
auction string, goods_issue date, goods_receipt date, total {_MONEY}, adjustment {_MONEY},
accrual {_MONEY}, contract {_MONEY}, post_charge {_MONEY}, spot {_MONEY}, misc {_MONEY},
weight double, volume double, distance double, units double, step_factor double,
file_date string, loaded_at {_TS}
"""

DELIVERY_LINES = """
shipment_id string, delivery_id string, item int, material string, order_id string, stage int,
ship_date date, ship_time string, carrier_id string, ship_point string, origin_zone string,
ship_to string, freight_code string, ship_condition string, business_unit string,
category_code string, gross_weight double, net_weight double, gross_volume double,
net_volume double, planned_gross_weight double, planned_net_weight double,
planned_gross_volume double, planned_net_volume double, max_weight double, max_volume double,
max_pallets double, floor_positions double, pallets double, theoretical_pallets double
"""

TARIFFS = f"""
report_date string, tariff_id string, origin_zone string, origin_site string, dest_zone string,
dest_postal string, dest_code string, carrier_id string, carrier_name string, service string,
status string, rate_code string, allocation_type string, allocation_profile string, award double,
effective date, expires date, per_mile {_MONEY}, base {_MONEY}, minimum {_MONEY}
"""

TENDER_SUMMARY = f"""
week_start date, origin_id string, origin_site string, dest_site string, carrier_id string,
carrier_name string, service string, customer string, primary_carrier string,
accepted int, rejected int, total int,
mon_accepted int, mon_total int, tue_accepted int, tue_total int, wed_accepted int, wed_total int,
thu_accepted int, thu_total int, fri_accepted int, fri_total int, sat_accepted int, sat_total int,
sun_accepted int, sun_total int,
weekly_award double, accept_rate double, reject_rate double, expected_volume double,
total_cost {_MONEY}, linehaul {_MONEY}, auction_premium {_MONEY}, carrier_mix {_MONEY},
unsourced {_MONEY}, fuel {_MONEY}, accessorial {_MONEY}
"""

TRUCK_PLANS = f"""
order_id string, tour_id bigint, released {_TS}, truck_type string, pallets double,
pallet_spots double, gross_weight double, gross_volume double
"""

ORDER_LINKS = f"order_id string, shipment_id string, loaded {_TS}"

REASON_OVERRIDES = f"""
match_key string, bucket string, reason string, arrival_reason string, updated_at {_TS}
"""

LANDING_LINES = f"file_path string, line_no int, line string, landed_at {_TS}"

VEHICLES = """
truck_type string, description string, max_weight double, inner_length double,
inner_width double, inner_height double
"""

LOCATIONS = """
location_id string, version int, is_current string, kind string, name string, city string,
state string, postal string, country string, site string, channel_id string, channel_name string,
key_account string, valid_from date
"""

SCHEMAS: dict[str, str] = {
    "shipment_events": SHIPMENT_EVENTS,
    "tenders": TENDERS,
    "charges": CHARGES,
    "delivery_lines": DELIVERY_LINES,
    "tariffs": TARIFFS,
    "tender_summary": TENDER_SUMMARY,
    "truck_plans": TRUCK_PLANS,
    "order_links": ORDER_LINKS,
    "reason_overrides": REASON_OVERRIDES,
    "landing_lines": LANDING_LINES,
    "vehicles": VEHICLES,
    "locations": LOCATIONS,
    "unit_costs": f"load_id string, business_unit string, units double, step_factor double, distance double, total_cost {_MONEY}",
    "customer_rules": "rule_no int, country string, freight_class string, name_contains string, customer string, channel string",
    "parameters": "param_group string, name string, value string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table as a StructType."""
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


# Columns of the charges table as stored after landing-file ingestion.
CHARGE_LANDING_COLUMNS = (
    "charge_id string, shipment_id string, delivery_id string, carrier_id string, charge_code string, "
    "charge_kind string, total decimal(18,2), spot decimal(18,2), contract decimal(18,2), "
    "goods_issue date, weight double, file_date string, loaded_at timestamp_ntz"
)
