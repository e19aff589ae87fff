"""Every mapping rule of the five audit feeds fires on a minimal record, with the expected rule id and type."""

import json

import pytest
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.operators.classify import classify
from trailhead.operators.envelope import redact_and_parse
from trailhead.sources import azure as AZ
from trailhead.sources import cloudtrail as CT
from trailhead.sources import gcp as GC
from trailhead.sources import m365 as MS
from trailhead.sources import okta as OK


def first_types(df):
    t = F.coalesce(F.try_element_at(F.col("results"), F.lit(1))["type"], F.lit("none"))
    return [(r["k"], r["rule_id"], r["t"]) for r in df.select("k", "rule_id", t.alias("t")).orderBy("k").collect()]


def check(rows, cases):
    assert rows == [(i, rule, typ) for i, (_, rule, typ) in enumerate(cases)]


AWS = [
    ({"eventName": "ConsoleLogin", "responseElements": {"ConsoleLogin": "FAILURE"}}, "A01", "login_failure"),
    ({"eventName": "ConsoleLogin"}, "A01", "login"),
    ({"eventName": "AttachRolePolicy"}, "A02", "role_assignment"),
    ({"eventName": "PutGroupPolicy"}, "A03", "iam_policy_attach"),
    ({"eventName": "CreatePolicyVersion"}, "A04", "iam_policy_create"),
    ({"eventName": "PutRolePermissionsBoundary"}, "A05", "iam_role_modify"),
    ({"eventName": "CreateAccessKey"}, "A06", "admin_action"),
    ({"eventName": "StopLogging"}, "A07", "cloudtrail_stop"),
    ({"eventName": "PutBucketLogging"}, "A08", "log_bucket_delete"),
    ({"eventName": "RevokeSecurityGroupEgress"}, "A09", "security_group_modify"),
    ({"eventName": "DeleteVirtualMFADevice"}, "A10", "mfa_disabled"),
    ({"eventName": "PutBucketAcl"}, "A11", "config_change"),
    ({"eventName": "GetObject"}, "A12", "object_get"),
    ({"eventName": "ListObjectsV2"}, "A13", "list_objects"),
    ({"eventName": "DescribeSecret"}, "A14", "secret_access"),
    ({"eventName": "CreateUser"}, "A15", "user_created"),
    ({"eventName": "AssumeRoleWithSAML", "recipientAccountId": "1",
      "requestParameters": {"roleArn": "arn:aws:iam::1:role/x"}}, "A16", "role_assignment"),
    ({"eventName": "CreateSAMLProvider"}, "A17", "federation_settings_update"),
    ({"eventName": "UpdateAccountPasswordPolicy"}, "A18", "setting_update"),
    ({"eventName": "GetTrailStatus"}, "A19", "api_request"),
    ({"eventName": "getobject"}, "default", "cloud_other"),
]


def test_aws_rules(spark):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(AWS)], "k int, record string")
    staged = CT.extract_fields(df.withColumn("_inner", J.parse_object(F.col("record"))))
    check(first_types(classify(staged, CT.rules(), CT.default_emit())), AWS)


def az(op, props=None):
    return {"operationName": {"value": op}, "properties": props or {}}


AZURE = [
    (az("Microsoft.Authorization/roleAssignments/write"), "Z01", "role_assignment"),
    (az("Microsoft.Authorization/roleAssignments/delete"), "Z02", "role_assignment"),
    (az("Microsoft.Authorization/roleDefinitions/write"), "Z03", "iam_policy_create"),
    (az("Microsoft.Authorization/policyAssignments/write"), "Z04", "iam_policy_attach"),
    (az("Microsoft.ManagedIdentity/userAssignedIdentities/assign"), "Z05", "iam_change"),
    (az("Microsoft.ManagedIdentity/userAssignedIdentities/write"), "Z06", "service_principal_created"),
    (az("microsoft.managedidentity/userassignedidentities/federatedidentitycredentials/WRITE"), "Z07", "config_change"),
    (az("Microsoft.AAD/users/write"), "Z08", "user_created"),
    (az("Microsoft.Directory/groupMembers/add"), "Z09", "org.add_member"),
    (az("Microsoft.Contoso/domains/federation/x"), "Z10", "federation_settings_update"),
    (az("Microsoft.Network/networkSecurityGroups/securityRules/write"), "Z11", "security_group_modify"),
    (az("Microsoft.Network/firewallPolicies/ruleCollectionGroups/write"), "Z12", "firewall_rule_add"),
    (az("Microsoft.Insights/diagnosticSettings/write",
        {"requestbody": json.dumps({"properties": {"workspaceId": ""}})}), "Z13", "audit_log_disabled"),
    (az("Microsoft.Insights/diagnosticSettings/delete"), "Z14", "audit_trail_delete"),
    (az("Microsoft.Security/pricings/write"), "Z15", "config_change"),
    (az("Microsoft.KeyVault/vaults/secrets/read"), "Z16", "secret_access"),
    (az("Microsoft.KeyVault/vaults/write"), "Z17", "config_change"),
    (az("Microsoft.Storage/storageAccounts/listKeys/action"), "Z18", "secret_access"),
    (az("Microsoft.Storage/storageAccounts/blobServices/containers/blobs/read"), "Z19", "bulk_read"),
    (az("Microsoft.Compute/virtualMachines/read"), "Z20", "vm_access"),
    (az("Microsoft.ContainerRegistry/registries/pull"), "Z21", "registry_access"),
    (az("Microsoft.Sql/servers/databases/export/action"), "Z22", "data_export"),
    (az("Microsoft.Sql/servers/databases/read"), "Z23", "database_access"),
    (az("Microsoft.AAD/conditionalAccessPolicies/delete"), "Z24", "mfa_requirement_removed"),
    (az("Microsoft.Subscription/subscriptions/write"), "Z25", "admin_action"),
    (az("Microsoft.App/managedEnvironments/write"), "Z26", "config_change"),
    (az("Microsoft.App/containerApps/listSecrets/action"), "Z27", "secret_access"),
    (az("Microsoft.App/managedEnvironments/managedCertificates/delete"), "Z28", "config_change"),
    (az("Microsoft.DocumentDB/databaseAccounts/write"), "Z29", "config_change"),
    (az("Microsoft.DocumentDB/databaseAccounts/sqlRoleAssignments/write"), "Z30", "iam_policy_attach"),
    (az("Microsoft.DocumentDB/databaseAccounts/sqlRoleAssignments/delete"), "Z31", "iam_policy_attach"),
    (az("Microsoft.DocumentDB/databaseAccounts/regenerateKey/action"), "Z32", "secret_access"),
    (az("Microsoft.ContainerRegistry/registries/write"), "Z33", "config_change"),
    (az("Microsoft.ContainerRegistry/registries/push/write"), "Z34", "dependency_add"),
    (az("Microsoft.Network/dnsZones/TXT/write"), "Z35", "config_change"),
    (az("Microsoft.authorization/roleAssignments/write"), "default", "cloud_other"),
]


def test_azure_rules(spark):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(AZURE)], "k int, record string")
    check(first_types(AZ.classify_azure(df)), AZURE)


def gc(method, request=None):
    return {"logName": "projects/p/logs/cloudaudit.googleapis.com%2Factivity",
            "protoPayload": {"methodName": method, "request": request or {}}}


GCP = [
    (gc("v1.SetIamPolicy", {"policy": {"bindings": [{"role": "roles/viewer", "members": ["user:a"]}]}}),
     "G01", "iam_policy_attach"),
    (gc("iam.CreateServiceAccount"), "G02", "user_created"),
    (gc("iam.PatchRole"), "G03", "iam_role_modify"),
    (gc("admin.assignRoleX"), "G04", "role_assignment"),
    (gc("admin.addGroupMember"), "G05", "member_added"),
    (gc("admin.createUser"), "G06", "member_added"),
    (gc("logging.DeleteSink"), "G07", "audit_trail_delete"),
    (gc("logging.UpdateBucket"), "G08", "audit_log_disabled"),
    (gc("admin.turnOffTwoStepVerification"), "G09", "mfa_disabled"),
    (gc("compute.firewalls.insert"), "G10", "firewall_rule_add"),
    (gc("compute.subnetworks.patch"), "G11", "security_group_modify"),
    (gc("admin.addDomainAlias"), "G12", "federation_settings_update"),
    (gc("storage.objects.get"), "G13", "object_get"),
    (gc("bigquery.tabledata.list"), "G14", "list_objects"),
    (gc("bigquery.jobs.insert"), "G15", "data_export"),
    (gc("cloudsql.instances.export"), "G16", "bulk_export"),
    (gc("secretmanager.AccessSecretVersion"), "G17", "secret_access"),
    (gc("cloudsql.instances.login"), "G18", "database_access"),
    (gc("google.login.LoginService.loginFailure"), "G19", "login_failure"),
    (gc("google.login.LoginService.login"), "G20", "login"),
    (gc("io.k8s.clusters.create"), "G21", "resource_access"),
    (gc("orgpolicy.setOrgPolicy"), "G22", "config_change"),
    (gc("storage.buckets.update"), "G23", "iam_policy_create"),
    (gc("artifactregistry.repositories.get"), "G24", "registry_access"),
    (gc("compute.instances.list"), "default", "cloud_other"),
]


def test_gcp_rules(spark):
    df = spark.createDataFrame([(i, "p", json.dumps(r)) for i, (r, _, _) in enumerate(GCP)],
                               "k int, project_id string, entry string")
    check(first_types(classify(GC.stage_gcp(df), GC.rules(), GC.default_emit())), GCP)


def ms(op, **kw):
    return dict({"Operation": op, "Workload": "AzureActiveDirectory"}, **kw)


M365 = [
    (ms("UserLoggedIn"), "M01", "login"), (ms("UserLoginFailed"), "M02", "login_failure"),
    (ms("Add member to role."), "M03", "role_assignment"),
    (ms("Add service principal."), "M04", "service_principal_created"), (ms("Add user."), "M05", "user_created"),
    (ms("Update domain."), "M06", "federation_settings_update"),
    (ms("Set directory settings."), "M07", "directory_settings_update"),
    (ms("Set federation settings on domain."), "M08", "trust_added"),
    (ms("Disable Strong Authentication."), "M09", "mfa_disabled"), (ms("Add policy."), "M10", "config_change"),
    (ms("MailItemsAccessed"), "M11", "bulk_read"), (ms("FileDownloaded"), "M12", "file_download"),
    (ms("FileSyncDownloadedFull"), "M13", "bulk_export"), (ms("PermissionLevelAdded"), "M14", "permission_change"),
    (ms("SharingSet"), "M15", "permission_change"), (ms("Set-Mailbox"), "M16", "audit_log_disabled"),
    (ms("Add app role assignment to service principal."), "M17", "role_assignment"),
    (ms("Consent to application."), "M18", "org.add_outside_collaborator"),
    (ms("MailboxLogin"), "M19", "resource_access"), (ms("Send"), "M20", "bulk_export"),
    (ms("Anything", ResultStatus="failed"), "M21", "login_failure"),
    (ms("Anything", ResultStatus="Succeeded"), "default", "cloud_other"),
]


def test_m365_rules(spark):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(M365)], "k int, record string")
    staged = MS.extract_fields(redact_and_parse(df, "record"))
    check(first_types(classify(staged, MS.rules(), MS.default_emit())), M365)


def ok(op, **kw):
    return dict({"eventType": op}, **kw)


OKTA = [
    (ok("user.session.start"), "O01", "login"), (ok("user.session.end"), "O02", "login"),
    (ok("user.authentication.auth_via_mfa", outcome={"result": "FAILURE"}), "O03", "login_failure"),
    (ok("user.authentication.sso"), "O04", "login_failure"),
    (ok("user.account.privilege.grant"), "O05", "role_assignment"),
    (ok("group.user_membership.add"), "O06", "member_added"),
    (ok("user.account.update_profile"), "O07", "permission_change"),
    (ok("application.user_membership.add"), "O08", "collaborator_added"),
    (ok("policy.lifecycle.update"), "O09", "mfa_disabled"), (ok("user.mfa.factor.deactivate"), "O10", "mfa_disabled"),
    (ok("user.mfa.factor.reset_all"), "O11", "mfa_requirement_removed"),
    (ok("policy.lifecycle.delete"), "O12", "setting_update"), (ok("system.agent.update"), "O13", "config_change"),
    (ok("user.account.reset_password"), "O14", "admin_action"), (ok("user.lifecycle.create"), "O15", "user_provisioned"),
    (ok("user.lifecycle.delete"), "O16", "admin_action"), (ok("application.lifecycle.update"), "O17", "setting_update"),
    (ok("system.api_token.revoke"), "O18", "admin_action"),
    (ok("user.session.impersonation.grant"), "O19", "admin_action"), (ok("iam.resource.read"), "O20", "secret_access"),
    (ok("application.provision.user"), "O21", "bulk_export"),
    (ok("user.account.report_suspicious_activity"), "O22", "login_failure"),
    (ok("security.threat.detected"), "O23", "login_failure"), (ok("policy.rule.update"), "O24", "firewall_rule_add"),
    (ok("user.session.START"), "default", "cloud_other"),
]


def test_okta_rules(spark):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(OKTA)], "k int, record string")
    check(first_types(classify(OK.stage_okta(df), OK.rules(), OK.default_emit())), OKTA)


@pytest.mark.parametrize("cases,module", [(AWS, CT), (AZURE, AZ), (GCP, GC), (M365, MS), (OKTA, OK)])
def test_tables_cover_every_rule(spark, cases, module):
    assert {rule for _, rule, _ in cases} == {r.rule_id for r in module.rules()} | {"default"}
