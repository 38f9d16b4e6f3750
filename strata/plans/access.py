"""Agent entitlements from sign-in logs.

Each sign-in token carries the user's groups in a claim; every rule whose
regular expression occurs in that text grants its agent. The claim is read
without checking signatures, so this is for analysing sign-in logs (who
would be offered which agent), not for granting access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tokens import token_claim_text
from strata.operators.joins import join_entitlements
from strata.sources.tables import scan_table

GROUP_CLAIM = "custom:groups"


def user_groups(signins: DataFrame, token_col: str = "token", claim: str = GROUP_CLAIM) -> DataFrame:
    """The sign-in rows with their group text (empty when absent)."""
    return signins.withColumn("user_groups", token_claim_text(signins[token_col], claim))


def user_agent_entitlements_df(signins: DataFrame, rules: DataFrame, agents: DataFrame,
                               token_col: str = "token", claim: str = GROUP_CLAIM) -> DataFrame:
    """One row per sign-in and granted agent: signin_id, user_id,
    user_groups, rule_no, agent_name. ``signins`` carries
    signin_id, user_id and the token."""
    users = user_groups(signins.select("signin_id", "user_id", token_col), token_col, claim).drop(token_col)
    granted = join_entitlements(users, "user_groups", rules, agents, item_key="agent_name")
    return granted.select("signin_id", "user_id", "user_groups", "rule_no", "agent_name")


def user_agent_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agents that the stored rules grant to each logged sign-in."""
    rules = scan_table(spark, tables_dir, "agent_rule").select(F.col("rule_id").alias("rule_no"), "pattern",
                                                               F.col("agent").alias("agent_name"))
    return user_agent_entitlements_df(scan_table(spark, tables_dir, "signin_log"), rules,
                                      rules.select("agent_name").distinct())
