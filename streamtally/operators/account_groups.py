"""Groups of accounts that share tokens, directly or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.components import connected_components
from streamtally.sources.workspace import save


def _present(column: str) -> F.Column:
    return F.when(~F.col(column).isin("", "null"), F.col(column)).alias(column)


def shared_account_groups(store: DataFrame) -> DataFrame:
    """One row per account: user_guid, group_id (the group's smallest account), accounts, tokens.

    Two accounts are linked if a token occurs with both, and groups follow links however far.
    Accounts and tokens that are null, empty or the text ``null`` are no keys.  ``accounts`` and
    ``tokens`` count the distinct ones of the group.

    Accounts and tokens are the two kinds of node of one graph, so a token that a third of all
    accounts use adds one link for each of them, not one for each pair.
    """
    seen = save(store.where(F.col("metric") == "user_guid").select(_present("user_guid"), _present("token_md5"))
                .where("user_guid IS NOT NULL").distinct(), "account-groups")
    # Accounts sort before tokens, so the smallest node of a group is its smallest account.
    account, token = F.concat(F.lit("a"), "user_guid"), F.concat(F.lit("t"), "token_md5")
    found = connected_components(seen.select(account.alias("a"), token.alias("b")))
    nodes = seen.select(account.alias("node")).distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    tokens = found.where("node LIKE 't%'")
    sizes = (nodes.select("component", F.lit(1).alias("account"), F.lit(0).alias("token"))
             .union(tokens.select("component", F.lit(0), F.lit(1)))
             .groupBy("component").agg(F.sum("account").alias("accounts"), F.sum("token").alias("tokens")))
    return nodes.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("user_guid"), F.expr("substring(component, 2)").alias("group_id"), "accounts", "tokens")
