"""Ledger feeds: bank transactions (Mercury) and crypto wallet transactions (Coinbase).

Both keep only transactions of listed accounts (a join with the account table, which also adds the account's
currency) and always yield ``cloud_other`` events whose actor is the counterparty or destination. A record without
a parseable time is skipped and reported as a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions import json as J
from trailhead.functions.text import non_empty
from trailhead.functions.time import parse_rfc3339, time_problem
from trailhead.session import session_cached
from trailhead.operators.classify import Emit, always, classify, fixed, put
from trailhead.operators.envelope import finish_events, redact_and_parse, seed_or, seed_text

BANK = "mercury"
WALLET = "coinbase"

@session_cached
def bank_emit() -> list[Emit]:
    """The feed's one event shape (built once per session)."""
    c = F.col
    v = F.col("_rec")
    return [Emit("cloud_other", [
        fixed("amount", c("amount")), always("currency", "USD"), always("kind", c("kind")),
        always("direction", c("direction")), put("counterparty", c("counterparty")),
        put("status_reason", J.jstr(v, "reasonForFailure")),
        put("merchant_category", J.jstr(v, ["merchant", "category"])),
        put("merchant_category_code", J.jstr(v, ["merchant", "categoryCode"])),
        put("status", c("status")), put("note", J.jstr(v, "note")), put("external_memo", J.jstr(v, "externalMemo")),
        put("bank_description", J.jstr(v, "bankDescription")), put("dashboard_link", J.jstr(v, "dashboardLink")),
        put("check_number", J.jstr(v, "checkNumber")), put("tracking_number", J.jstr(v, "trackingNumber")),
    ])]


@session_cached
def wallet_emit() -> list[Emit]:
    """The feed's one event shape (built once per session)."""
    c = F.col
    return [Emit("cloud_other", [
        always("tx_type", c("tx_type")), put("amount", c("amount")), put("currency", c("tx_currency")),
        put("native_amount", c("native_amount")), put("native_currency", c("native_currency")),
        put("status", c("status")), put("to_address", non_empty(c("to_address"), c("to_resource"))),
        put("from", non_empty(c("from_id"), c("from_resource"))), put("network_hash", c("network_hash")),
        put("title", c("details_title")), put("subtitle", c("details_subtitle")),
    ])]



def account_table(accounts: DataFrame) -> DataFrame:
    """Listed accounts: ``source``, ``account_id``, ``currency`` and ``balance`` (text).

    Wallets whose record id is empty are not listed. A wallet's currency is its ``currency`` text or
    ``currency.code``; bank accounts are in USD.
    """
    v = J.parse_object(F.col("record"))
    cur = F.coalesce(J.jstr(v, "currency"), J.jstr(v, ["currency", "code"]))
    rec_id = J.jstr(v, "id")
    return accounts.select(
        "source",
        "account_id",
        F.when(F.col("source") == BANK, F.lit("USD")).otherwise(cur).alias("currency"),
        J.jstr(v, ["balance", "amount"]).alias("balance"),
    ).where((F.col("source") != WALLET) | (F.coalesce(rec_id, F.lit("")) != ""))


def attach_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join of transactions to listed accounts on source and account id, adding ``currency``.

    The account table is a small dimension (one row per account); Spark broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise. A hot account needs no special
    handling either way: the transactions side is never grouped by account here.
    """
    return txns.join(account_table(accounts).drop("balance"), ["source", "account_id"], "inner")


def select_wallets(accounts: DataFrame, has_floor: bool) -> DataFrame:
    """Wallets to read: on a first run those whose balance parses as a non-zero number; with a floor all of them."""
    wallets = account_table(accounts).where(F.col("source") == WALLET)
    if has_floor:
        return wallets.select("account_id", "currency")
    amount = F.col("balance").try_cast("double")
    return wallets.where(amount.isNotNull() & (amount != 0)).select("account_id", "currency")


def stage_mercury(txns: DataFrame) -> DataFrame:
    """Bank transactions parsed, with ``_ts`` the first parseable of ``postedAt`` and ``createdAt``."""
    staged = redact_and_parse(txns.where(F.col("source") == BANK), "record")
    v = F.col("_rec")
    amount_node = J.node(v, "amount")
    posted, created = J.jstr(v, "postedAt"), J.jstr(v, "createdAt")
    return staged.select(
        "*",
        J.jstr(v, "id").alias("tx_id"),
        F.coalesce(F.when(J.is_number(amount_node), F.try_variant_get(amount_node, "$", "double")), F.lit(0.0))
        .alias("amount"),
        J.jstr(v, "kind").alias("kind"),
        J.jstr(v, "status").alias("status"),
        J.jstr(v, "counterpartyName").alias("counterparty"),
        F.coalesce(parse_rfc3339(posted), parse_rfc3339(created)).alias("_ts"),
        time_problem(posted, created).alias("_time_problem"),
    )


def normalize_mercury(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bank transactions of listed accounts to events (not yet deduplicated); rows without a time are skipped.

    Extra columns: amount, direction, status, kind.
    """
    staged = attach_accounts(stage_mercury(txns), accounts).where(F.col("_ts").isNotNull())
    v = F.col("_rec")
    c = F.col
    direction = F.when(c("amount") < 0, F.lit("outgoing")).otherwise(F.lit("incoming"))
    staged = staged.withColumn("direction", direction)
    emit = bank_emit()
    classified = classify(staged, [], emit)
    org = c("account_id")
    seed = seed_or("mercury:", c("tx_id"), seed_text("mercury:", org, ":", c("record")))
    return finish_events(
        classified,
        source=BANK,
        seed=seed,
        actor=c("counterparty"),
        org=org,
        timestamp=c("_ts"),
        ts_reliable=F.lit(True),
        raw=c("_raw"),
        scope=F.lit(BANK),
        ingested_at=c("landed_at"),
        extra={"amount": c("amount"), "direction": c("direction"), "status": c("status"), "kind": c("kind"),
               "tx_id": c("tx_id")},
    )


def stage_coinbase(txns: DataFrame) -> DataFrame:
    """Wallet transactions parsed, with ``_ts`` from ``created_at`` (NULL when missing or bad)."""
    staged = redact_and_parse(txns.where(F.col("source") == WALLET), "record")
    v = F.col("_rec")
    amount = J.node(v, "amount")
    native = J.node(v, "native_amount")
    created = J.jstr(v, "created_at")
    return staged.select(
        "*",
        J.jstr(v, "id").alias("tx_id"),
        J.jstr(v, "type").alias("tx_type"),
        J.jstr(v, "status").alias("status"),
        J.jstr(amount, "amount").alias("amount"),
        J.jstr(amount, "currency").alias("tx_currency"),
        J.jstr(native, "amount").alias("native_amount"),
        J.jstr(native, "currency").alias("native_currency"),
        J.jstr(v, ["to", "address"]).alias("to_address"),
        J.jstr(v, ["to", "resource"]).alias("to_resource"),
        J.jstr(v, ["from", "id"]).alias("from_id"),
        J.jstr(v, ["from", "resource"]).alias("from_resource"),
        J.jstr(v, ["details", "title"]).alias("details_title"),
        J.jstr(v, ["details", "subtitle"]).alias("details_subtitle"),
        J.jstr(v, ["network", "hash"]).alias("network_hash"),
        parse_rfc3339(created).alias("_ts"),
        time_problem(created).alias("_time_problem"),
    )


def normalize_coinbase(txns: DataFrame, wallets: DataFrame) -> DataFrame:
    """Wallet transactions to events (not yet deduplicated); rows without a parseable ``created_at`` are skipped.

    ``wallets`` has ``account_id`` and ``currency`` (see :func:`select_wallets`). Extra columns: tx_type, amount,
    currency, native_amount, status.
    """
    staged = stage_coinbase(txns).join(
        wallets.select("account_id", F.col("currency").alias("wallet_currency")), "account_id", "inner"
    ).where(F.col("_ts").isNotNull())
    c = F.col
    send_to = F.when(c("tx_type") == "send", non_empty(c("to_address"), c("to_resource")))
    actor = F.coalesce(
        send_to,
        non_empty(c("details_subtitle"), c("from_id"), c("from_resource")),
        F.concat(F.lit("coinbase:"), F.coalesce(c("wallet_currency"), F.lit(""))),
    )
    emit = wallet_emit()
    classified = classify(staged, [], emit)
    org = c("account_id")
    seed = seed_or("coinbase:", c("tx_id"), seed_text("coinbase:", org, ":", c("tx_type"), ":", c("record")))
    return finish_events(
        classified,
        source=WALLET,
        seed=seed,
        actor=actor,
        org=org,
        timestamp=c("_ts"),
        ts_reliable=F.lit(True),
        raw=c("_raw"),
        scope=F.lit(WALLET),
        ingested_at=c("landed_at"),
        extra={"tx_type": c("tx_type"), "amount": c("amount"), "currency": c("tx_currency"),
               "native_amount": c("native_amount"), "status": c("status")},
    )
