"""String constants used in verdicts."""

# Values of cert_status.
VALID = "valid"
EXPIRING_SOON = "expiring soon"
EXPIRED = "expired"
INVALID = "invalid"

# Values of issue_category.
CERT_OK = "SSL_CERT_OK"
INPUT_ERROR = "DATA_INPUT_ERROR"
NETWORK_ERROR = "NETWORK_ERROR"
CERT_ERROR = "SSL_CERT_ERROR"
UNKNOWN_ERROR = "UNKNOWN_ERROR"

# Values of alert_type.
NO_ALERT = "NO_ALERT"
INVALID_ALERT = "INVALID_ALERT"

# Placeholder for a missing or unparseable name or date.
NOT_AVAILABLE = "N/A"

# Count column names for each status and failure category.
STATUS_COLUMNS = {
    VALID: "valid",
    EXPIRING_SOON: "expiring_soon",
    EXPIRED: "expired",
    INVALID: "invalid",
}
FAILURE_COLUMNS = {
    INPUT_ERROR: "input_errors",
    NETWORK_ERROR: "network_errors",
    CERT_ERROR: "cert_errors",
    UNKNOWN_ERROR: "unknown_errors",
}
