"""Shared vocabulary: the canonical event types and the event envelope."""

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The canonical event types consumers match byte for byte, plus the catch-all.
CANONICAL_TYPES = (
    "login", "login_success", "login_failure",
    "role_assignment", "admin_action", "permission_change", "iam_change", "iam_policy_attach",
    "iam_policy_create", "iam_role_modify",
    "user_created", "user_provisioned", "service_principal_created", "member_added", "org.add_member",
    "trust_added", "federation_settings_update", "directory_settings_update", "collaborator_added",
    "org.add_outside_collaborator",
    "cloudtrail_stop", "log_bucket_delete", "audit_log_disabled", "audit_trail_delete", "mfa_disabled",
    "mfa_requirement_removed",
    "config_change", "setting_update", "security_group_modify", "firewall_rule_add", "dependency_add",
    "object_get", "list_objects", "bulk_read", "bulk_export", "data_export", "file_download",
    "secret_access", "database_access", "registry_access", "resource_access", "vm_access", "api_request",
    "cloudwatch_alarm", "guardduty_finding",
    "cloud_other",
)

CATCH_ALL = "cloud_other"

# Types that stop or weaken audit logging or MFA.
AUDIT_BLINDING_TYPES = (
    "cloudtrail_stop", "log_bucket_delete", "audit_log_disabled", "audit_trail_delete",
    "mfa_disabled", "mfa_requirement_removed",
)

# Types that move data out of a store.
DATA_MOVEMENT_TYPES = ("object_get", "list_objects", "bulk_read", "bulk_export", "data_export", "file_download")

# The seven fields every event line carries, in order.
ENVELOPE_COLUMNS = ("id", "source", "type", "actor", "timestamp", "org", "payload")

ENVELOPE_SCHEMA = StructType([
    StructField("id", StringType(), False),
    StructField("source", StringType(), False),
    StructField("type", StringType(), False),
    StructField("actor", StringType(), False),
    StructField("timestamp", TimestampType(), False),
    StructField("org", StringType(), False),
    StructField("payload", StringType(), False),
])

# Bookkeeping columns that normalization jobs carry next to the envelope.
BOOKKEEPING_SCHEMA = StructType([
    StructField("scope", StringType(), True),
    StructField("rule_id", StringType(), True),
    StructField("ordinal", IntegerType(), True),
])
