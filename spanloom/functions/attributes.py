"""Column expressions for raw spans, which store name fields in an attribute map."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

# Attribute keys sent by tracing agents.
OPERATION = "method_fqn"
APP = "application_name"
HOST = "host"
HOST_FALLBACK = "host_name"
HOST_IP = "host_ip"
PROCESS_ID = "application_pid"
LANGUAGE = "application_language"
TENANT = "landscape_token"


def attribute(key: str) -> Column:
    """Return an attribute's value, or null if it is missing or not a string."""
    return col("attributes")[key]


def attribute_or_empty(key: str) -> Column:
    """Return an attribute's value, or an empty string if it is missing or not a string."""
    return coalesce(attribute(key), lit(""))


def reported_host() -> Column:
    """Return the host from whichever attribute key the agent uses."""
    return coalesce(attribute(HOST), attribute(HOST_FALLBACK))


def has_ids() -> Column:
    """Check that a raw span has the trace and span IDs needed to place it in a call tree."""
    return expr("length(trace_id) > 0 AND length(span_id) > 0")
