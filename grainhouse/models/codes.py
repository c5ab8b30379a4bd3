"""Reference codes shared by all companies in the group."""

FIELD_SERVICE = 1
DEPOT_REPAIR = 2
MANUFACTURING = 3
GENERAL_LEAVE = 4

# Activity types for time bookings, as key -> (code, description).
SERVICE_MODULES = {
    FIELD_SERVICE: ("FIELD_SERVICE", "Service work at a customer's site"),
    DEPOT_REPAIR: ("DEPOT_REPAIR", "Repairs in the group's workshops"),
    MANUFACTURING: ("MANUFACTURING", "Work on a production order"),
    GENERAL_LEAVE: ("GENERAL_LEAVE", "Leave and other time that isn't productive"),
}

# Legacy systems identify the activity by name instead of by numeric key.
LEGACY_JOB_TYPES = {
    "SERVICE": FIELD_SERVICE,
    "WORKSHOP": DEPOT_REPAIR,
    "LEAVE": GENERAL_LEAVE,
}

# Released and completed operations. Other statuses have no plan to compare actuals against.
STATUSES_IN_SCOPE = (7, 8)

MODERN_SYSTEM = "MODERN_ERP"
LEGACY_SYSTEM = "LEGACY"
ASSUMED_HOURS_UNIT = "HR (assumed, no unit column in source)"
UNKNOWN_CODE = "UNKNOWN"
