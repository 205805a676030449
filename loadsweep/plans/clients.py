"""Extract producer and consumer settings from sweep specs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.functions import client_props
from loadsweep.plans.specs import get_valid_options


def _explode_client_options(specs: DataFrame) -> DataFrame:
    exploded = get_valid_options(specs).selectExpr(
        "*", "posexplode(producer_props_options) AS (option_no, producer)"
    )
    return exploded.selectExpr(
        "execution_id",
        "option_no",
        "producer",
        "consumer_props_options[option_no] AS consumer",
    )


def parse_client_properties(specs: DataFrame) -> DataFrame:
    """Return one row per valid execution, client option, side (producer or consumer) and property."""
    unpivoted = _explode_client_options(specs).selectExpr(
        "execution_id",
        "option_no",
        "stack(2, 'producer', producer, 'consumer', consumer) AS (side, text)",
    )
    return unpivoted.selectExpr(
        "execution_id",
        "option_no",
        "side",
        f"explode({client_props.settings_map('text')}) AS (prop_name, prop_value)",
    )


def get_security_settings(specs: DataFrame) -> DataFrame:
    """Return the security protocols of each client option, and its consumer properties without SSL settings."""
    return _explode_client_options(specs).selectExpr(
        "execution_id",
        "option_no",
        f"{client_props.security_protocol('producer')} AS producer_protocol",
        f"{client_props.security_protocol('consumer')} AS consumer_protocol",
        f"{client_props.remove_ssl_settings('consumer')} AS consumer_extra_props",
    )
