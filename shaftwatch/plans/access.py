"""Who may do what: permissions through roles, and an audit of decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.sources.tables import load


def user_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role and permission codes in force for every user who isn't deleted.

    Roles and permissions count if they are enabled and not deleted.  Both
    lists are free of repeats and in menu order: by sort_order, unset last,
    then by code.  A user without any has empty lists.
    """
    in_force = "status = 1 AND deleted = 0"
    users = load(spark, base_dir, "users").where("deleted = 0")
    roles = load(spark, base_dir, "roles").where(in_force)
    permissions = load(spark, base_dir, "permissions").where(in_force).select(
        "permission_code", F.struct(F.col("sort_order").isNull().alias("unset"), "sort_order",
                                    F.col("permission_code").alias("code")).alias("permission"))
    held = (users.select("user_id", F.explode("role_codes").alias("role_code"))
            .join(roles, "role_code")
            .select("user_id", "permission_codes", F.struct(
                F.col("sort_order").isNull().alias("unset"), "sort_order",
                F.col("role_code").alias("code")).alias("role")))
    role_lists = held.groupBy("user_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    permission_lists = (held.select("user_id", F.explode("permission_codes").alias("permission_code"))
                        .join(permissions, "permission_code").groupBy("user_id")
                        .agg(F.array_sort(F.collect_set("permission")).alias("permissions")))
    none = F.array().cast("array<string>")
    return (users.join(role_lists, "user_id", "left").join(permission_lists, "user_id", "left")
            .select("user_id", "username", F.col("status").cast("int").alias("status"),
                    F.coalesce("roles.code", none).alias("role_codes"),
                    F.coalesce("permissions.code", none).alias("permission_codes")))


def threshold_decision_audit(spark: SparkSession, base_dir: str,
                             permission: str = "threshold:approve") -> DataFrame:
    """Decided threshold requests whose decision breaks a rule, with the reasons.

    NO_APPROVER: nobody is named.  SELF_DECIDED: the applicant decided.
    NOT_PERMITTED: the approver's roles don't grant ``permission`` today.
    """
    decided = load(spark, base_dir, "threshold_requests",
                   ["request_id", "applicant", "approver", "status"]).where("status IN (1, 2)")
    granted = load(spark, base_dir, "permissions").where(
        (F.col("permission_code") == permission) & (F.col("status") == 1) & (F.col("deleted") == 0))
    granting = (load(spark, base_dir, "roles", ["role_code", "permission_codes"])
                .select("role_code", F.explode("permission_codes").alias("permission_code"))
                .join(granted, "permission_code", "left_semi"))
    approvers = (load(spark, base_dir, "users", ["username", "deleted", "role_codes"]).where("deleted = 0")
                 .select("username", F.explode("role_codes").alias("role_code"))
                 .join(granting, "role_code", "left_semi")
                 .select(F.col("username").alias("approver"), F.lit(True).alias("permitted")).distinct())
    findings = F.filter(F.array(
        F.when(F.col("approver").isNull(), "NO_APPROVER"),
        F.when(F.col("approver") == F.col("applicant"), "SELF_DECIDED"),
        F.when(F.col("approver").isNotNull() & F.col("permitted").isNull(), "NOT_PERMITTED")),
        lambda f: f.isNotNull())
    return (decided.join(approvers, "approver", "left")
            .select("request_id", "approver", findings.alias("findings")).where("size(findings) > 0"))
