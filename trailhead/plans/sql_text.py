"""Fragments shared by the DuckDB statements that state some jobs' results (over the landed tables registered
as views by name): strict JSON string reads, RFC 3339 times, the archive key pattern and common sub-queries.

A string field counts only when the JSON value is a string, as in the jobs.
"""


# A JSON text field, only when it is a JSON string.
_STRING_FIELD = "(CASE WHEN json_valid({t}) AND json_type({t}, '{p}') = 'VARCHAR' THEN json_extract_string({t}, '{p}') END)"


def sql_string(text: str, path: str) -> str:
    return _STRING_FIELD.format(t=text, p=path)


TRAIL_LOG_REGEX = r"^AWSLogs/(o-[^/]+/)?([0-9]{12})/CloudTrail/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+\.json\.gz$"


LISTED_ACCOUNTS_SQL = f"""
SELECT account_id, source,
       CASE WHEN source = 'mercury' THEN 'USD'
            ELSE coalesce({sql_string('record', '$.currency')}, {sql_string('record', '$.currency.code')}) END AS currency,
       {sql_string('record', '$.balance.amount')} AS balance
FROM ledger_accounts
WHERE source <> 'coinbase' OR coalesce({sql_string('record', '$.id')}, '') <> ''
"""


BLOB_WINDOW_SQL = """
SELECT * FROM m365_blobs
WHERE content_type IN ('Audit.AzureActiveDirectory', 'Audit.Exchange', 'Audit.SharePoint', 'Audit.General')
  AND created >= (SELECT max(created) FROM m365_blobs) - INTERVAL 24 HOURS
  AND created <= (SELECT max(created) FROM m365_blobs)
"""


RFC3339_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def sql_time(expr: str) -> str:
    """RFC 3339 text to a UTC timestamp, fractions cut to microseconds; NULL for any other shape."""
    cut = f"regexp_replace({expr}, '(\\.\\d{{6}})\\d+', '\\1')"
    return (f"(CASE WHEN regexp_matches({expr}, '{RFC3339_REGEX}') "
            f"THEN timezone('UTC', TRY_CAST({cut} AS TIMESTAMPTZ)) END)")


FINDING_VERSIONS_SQL = f"""
SELECT
  sha256('aws:guardduty:' || coalesce(nullif({sql_string('finding', '$.Id')}, ''), finding)) AS id,
  landed_at,
  coalesce({sql_string('finding', '$.AccountId')}, '') AS org,
  coalesce({sql_string('finding', '$.Resource.AccessKeyDetails.UserName')}, '') AS actor,
  coalesce({sql_time(sql_string('finding', '$.UpdatedAt'))},
           timezone('UTC', (SELECT max(landed_at) FROM guardduty_findings))) AS timestamp,
  {sql_time(sql_string('finding', '$.UpdatedAt'))} AS updated_at,
  {sql_string('finding', '$.Type')} AS finding_type,
  CASE WHEN json_type(finding, '$.Severity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(finding, '$.Severity') AS DOUBLE) END AS severity,
  CASE WHEN json_type(finding, '$.Service.Archived') = 'BOOLEAN'
       THEN CAST(json_extract(finding, '$.Service.Archived') AS BOOLEAN) END AS archived,
  CASE WHEN json_type(finding, '$.Service.Count') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(trunc(CAST(json_extract(finding, '$.Service.Count') AS DOUBLE)) AS BIGINT) END AS count
FROM guardduty_findings WHERE json_valid(finding) AND starts_with(ltrim(finding), '{{')
"""


# The audit-trail event type of an archive entry, by the ordered AWS rules (names compared exactly).
AWS_TYPE_CASE = """
CASE
  WHEN op = 'ConsoleLogin' THEN CASE lower(console) WHEN 'failure' THEN 'login_failure'
                                                    WHEN 'success' THEN 'login_success' ELSE 'login' END
  WHEN op IN ('AddUserToGroup', 'AddRoleToInstanceProfile', 'AttachRolePolicy') THEN 'role_assignment'
  WHEN op IN ('AttachUserPolicy', 'AttachGroupPolicy', 'PutUserPolicy', 'PutGroupPolicy', 'PutRolePolicy')
    THEN 'iam_policy_attach'
  WHEN op IN ('CreatePolicy', 'CreatePolicyVersion') THEN 'iam_policy_create'
  WHEN op IN ('UpdateRole', 'PutRolePermissionsBoundary', 'CreateRole') THEN 'iam_role_modify'
  WHEN op = 'CreateAccessKey' THEN 'admin_action'
  WHEN op IN ('DeleteTrail', 'StopLogging') THEN 'cloudtrail_stop'
  WHEN op IN ('DeleteBucket', 'PutBucketLogging') THEN 'log_bucket_delete'
  WHEN op IN ('AuthorizeSecurityGroupIngress', 'AuthorizeSecurityGroupEgress', 'RevokeSecurityGroupIngress',
              'RevokeSecurityGroupEgress', 'CreateSecurityGroup', 'DeleteSecurityGroup',
              'ModifyNetworkInterfaceAttribute') THEN 'security_group_modify'
  WHEN op IN ('DeactivateMFADevice', 'DeleteVirtualMFADevice') THEN 'mfa_disabled'
  WHEN op IN ('PutBucketPolicy', 'PutBucketAcl') THEN 'config_change'
  WHEN op = 'GetObject' THEN 'object_get'
  WHEN op IN ('ListObjects', 'ListObjectsV2') THEN 'list_objects'
  WHEN op IN ('GetSecretValue', 'DescribeSecret') THEN 'secret_access'
  WHEN op = 'CreateUser' THEN 'user_created'
  WHEN op IN ('AssumeRole', 'AssumeRoleWithSAML', 'AssumeRoleWithWebIdentity') THEN
    CASE WHEN role_account <> '' AND coalesce(recipient, '') <> '' AND role_account <> recipient
         THEN 'trust_added' ELSE 'role_assignment' END
  WHEN op IN ('UpdateSAMLProvider', 'CreateSAMLProvider') THEN 'federation_settings_update'
  WHEN op = 'UpdateAccountPasswordPolicy' THEN 'setting_update'
  WHEN op IN ('LookupEvents', 'GetTrailStatus') THEN 'api_request'
  ELSE 'cloud_other'
END
"""


ZONELESS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def time_counts_sql(feed: str, table: str, scope: str, text: str, path: str, zoneless: bool = False) -> str:
    t = sql_string(text, path)
    if zoneless:
        t = f"(CASE WHEN regexp_matches({t}, '{ZONELESS_REGEX}') THEN {t} || 'Z' ELSE {t} END)"
    return (f"SELECT '{feed}' AS feed, {scope} AS scope, count({sql_time(t)}) AS reliable, "
            f"count(*) - count({sql_time(t)}) AS unreliable, max({sql_time(t)}) AS max_ts FROM {table} GROUP BY ALL")
