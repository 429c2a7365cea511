"""DDL schemas for the input tables."""

# An array of relative distinguished names (RDNs), each an array of attributes.
DISTINGUISHED_NAME = "array<array<struct<key: string, value: string>>>"

HOST_LIST = """
    endpoint_id bigint, hostname string, port int, team string, environment string,
    added_at timestamp
"""

HOST_CHANGES = """
    change_id bigint, endpoint_id bigint, change_type string, hostname string, port int,
    team string, environment string, changed_at timestamp
"""

ENDPOINT_REPLIES = f"""
    hostname string, port int, attempt int, delay_ms int, not_before string, not_after string,
    issuer {DISTINGUISHED_NAME}, subject {DISTINGUISHED_NAME}, error string
"""

PROBE_RUNS = (
    "run_id bigint, started_at timestamp, finished_at timestamp, settings_json string"
)

PROBE_ATTEMPTS = f"""
    attempt_id bigint, run_id bigint, endpoint_id bigint, hostname string, port int, attempt int,
    observed_at timestamp, logged_at timestamp, elapsed_ms int, not_before string,
    not_after string, issuer {DISTINGUISHED_NAME}, subject {DISTINGUISHED_NAME},
    serial_number string, alt_names array<string>, error string
"""

RESULTS = """
    hostname string, port int, is_valid boolean, cert_issuer string, cert_subject string,
    valid_from string, valid_to string, days_to_expiry int, cert_status string,
    issue_category string, error_message string, alert_type string, run_date string
"""

AGENT_LINES = "line_id bigint, agent string, payload string"

CA_CERTS = f"""
    ca_id bigint, subject {DISTINGUISHED_NAME}, issuer {DISTINGUISHED_NAME}, not_before string,
    not_after string, in_trust_store boolean
"""

DNS_RECORDS = "dns_name string, record_type string, points_to string"

TRIAGE_LABELS = "attempt_id bigint, cause string"
