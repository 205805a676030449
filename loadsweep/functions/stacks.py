"""Build and parse stack names, which encode the cluster properties used in all downstream analyses.

PREFIX--BROKERS-TYPE-STORAGE-t|f-VERSION[-THROUGHPUT]
"""

from __future__ import annotations

from loadsweep.functions.text import contains, extract, first_match

# Cluster properties and their SQL types, in the order they appear in the stack name.
CLUSTER_PROPERTIES = {
    "cluster_id": "string",
    "num_brokers": "int",
    "broker_type": "string",
    "broker_storage": "int",
    "in_cluster_encryption": "string",
    "broker_version": "string",
    "provisioned_throughput": "int",
}
# Stack name regex, with one capture group per property.
_STACK_NAME = r"(?<!\S)(\S+)--(\d+)-([a-zA-Z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?"


def stack_name_from_arn(arn: str) -> str:
    """Extract the stack name from an execution ARN of the form `...:STACK-main:NAME`."""
    fields = rf"split(regexp_replace({arn}, '\\A\\s+', ''), ':')"
    return f"substring_index(try_element_at({fields}, -2), '-main', 1)"


def encode(
    prefix: str,
    brokers: str,
    instance_type: str,
    storage: str,
    encrypted: str,
    version: str,
) -> str:
    """Build the stack name for a new cluster. Return null if any property other than `encrypted` is null."""
    fields = [
        brokers,
        _strip_non_alphanumeric(instance_type),
        storage,
        f"IF({encrypted}, 't', 'f')",
        _strip_non_alphanumeric(version),
    ]
    return f"concat({prefix}, " + ", '-', ".join(fields) + ")"


def _strip_non_alphanumeric(text: str) -> str:
    return f"regexp_replace({text}, '[^A-Za-z0-9]', '')"


def cluster_properties(stack_name: str) -> dict[str, str]:
    """Parse a stack name into one typed expression per cluster property. Provisioned throughput defaults to 0."""
    fields = {
        name: first_match(stack_name, _STACK_NAME, group)
        for group, name in enumerate(CLUSTER_PROPERTIES, 1)
    }
    fields["provisioned_throughput"] = (
        f"concat_ws('', '0', {fields['provisioned_throughput']})"
    )
    return {
        name: f"try_cast({field} AS {CLUSTER_PROPERTIES[name]})"
        for name, field in fields.items()
    }


def size_rank(broker_type: str) -> str:
    """Return a sort key that orders m5 broker types by size, or null for other instance families."""
    return f"""CASE WHEN {contains(broker_type, "m5large")} THEN 0
                    WHEN {contains(broker_type, "m5xlarge")} THEN 1
                    ELSE {extract(broker_type, "m5([0-9]+)xlarge", "int")} END"""


def broker_size_units(broker_type: str) -> str:
    """Return the broker size as a multiple of `m5large`, or null unless it exactly matches an m5 type."""
    multiplier = extract(broker_type, r"\Am5([0-9]+)xlarge\z", "double")
    return f"CASE {broker_type} WHEN 'm5large' THEN 1 WHEN 'm5xlarge' THEN 2 ELSE 2 * {multiplier} END"
