"""SQL expression builders for the three resources of a host, VM, task or request.

Each rule is a SQL template in which ``$r`` expands to cpu, ram and disk. For example,
``all_resources("free_$r >= $r")`` checks that free capacity covers demand for all three.
"""

from fleetfit.functions.sql import double, is_in

# Listed in tie-breaking order.
RESOURCES = ("cpu", "ram", "disk")
FREE = ("free_cpu", "free_ram", "free_disk")

# Schedulable states in order of preference: waking an idle machine costs energy.
USABLE_STATES = ("ACTIVE", "IDLE")

# Inclusive bounds of the target utilisation range, which applies to every resource of a host.
LOW_LOAD_THRESHOLD = 0.7
HIGH_LOAD_THRESHOLD = 0.9

# Importance of a resource with no free capacity: the largest finite double.
EXHAUSTED_IMPORTANCE = 1.7976931348623157e308


def expand_per_resource(template: str) -> list[str]:
    return [template.replace("$r", resource) for resource in RESOURCES]


def named_resource_exprs(name_template: str, template: str) -> dict[str, str]:
    """Build three named expressions, e.g. ``named_resource_exprs("free_$r", "sum(free_$r)")``."""
    return dict(zip(expand_per_resource(name_template), expand_per_resource(template)))


def all_resources(template: str) -> str:
    return f"({' AND '.join(expand_per_resource(template))})"


def any_resource(template: str) -> str:
    return f"({' OR '.join(expand_per_resource(template))})"


def max_across_resources(template: str) -> str:
    return f"greatest({', '.join(expand_per_resource(template))})"


def min_across_resources(template: str) -> str:
    return f"least({', '.join(expand_per_resource(template))})"


def argmax_resource(template: str) -> str:
    """Select the name of the resource with the highest non-null value, or null if all are null."""
    branches = " ".join(expand_per_resource(f"WHEN {template} THEN '$r'"))
    return f"CASE {max_across_resources(template)} {branches} END"


def resource_value(resource_col: str, template: str) -> str:
    """Select the template's value for the resource named in ``resource_col``."""
    branches = " ".join(expand_per_resource(f"WHEN '$r' THEN {template}"))
    return f"CASE {resource_col} {branches} END"


def resource_index(resource_col: str) -> str:
    """Map the resource named in ``resource_col`` to its index in ``RESOURCES``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(RESOURCES)
    )
    return f"CASE {resource_col} {branches} END"


def explode_resources(**templates: str) -> str:
    """Unpivot to one row per resource, with a ``resource`` column and one column per template."""
    values = ", ".join(expand_per_resource(", ".join(["'$r'", *templates.values()])))
    return f"stack({len(RESOURCES)}, {values}) AS (resource, {', '.join(templates)})"


def capacity_ratio(amount: str, capacity: str = "$r") -> str:
    """Compute ``amount / capacity``, or null if the capacity is not positive."""
    return f"CASE WHEN {capacity} > 0 THEN ({amount}) / {capacity} END"


def tier(states: tuple[str, ...] = USABLE_STATES) -> str:
    """Map a machine's state to its zero-based preference rank in ``states``, or null if absent."""
    branches = " ".join(
        f"WHEN '{state}' THEN {index}L" for index, state in enumerate(states)
    )
    return f"CASE state {branches} END"


UTILISATION_EXPR = capacity_ratio("$r - free_$r")
IS_IN_USE = any_resource("free_$r <> $r")
IS_USABLE = is_in("state", USABLE_STATES)
IS_ALIVE = "state <> 'DEAD'"
HAS_VALID_AMOUNTS = f"coalesce({all_resources('$r >= 0')}, false)"

# Derive a machine's state from its load. The second expression only updates usable machines.
STATE_BY_LOAD_EXPR = f"IF({IS_IN_USE}, 'ACTIVE', 'IDLE')"
RECOMPUTED_STATE_EXPR = f"IF({IS_USABLE}, {STATE_BY_LOAD_EXPR}, state)"


def overloaded(
    high: float = HIGH_LOAD_THRESHOLD, utilisation: str = UTILISATION_EXPR
) -> str:
    """Check whether any resource's utilisation is above ``high``. Never evaluates to null."""
    return f"coalesce({max_across_resources(utilisation)} > {double(high)}, false)"


def underloaded(
    low: float = LOW_LOAD_THRESHOLD, utilisation: str = UTILISATION_EXPR
) -> str:
    """Check whether any resource's utilisation is below ``low``. Never evaluates to null."""
    return f"coalesce({min_across_resources(utilisation)} < {double(low)}, false)"
