"""Publish tables for outside readers without personal data.

Customers lose their names and addresses and get a keyed token instead; free texts lose email
addresses, phone numbers and social security numbers.  What is about to go out is then searched for
the address of every customer, and nothing is published while one is left.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.text import PII_PATTERNS
from tidewater.session import job_dir
from tidewater.sources import store
from tidewater.sources.tables import Tables

#: The session setting that holds the secret of the tokens.
SECRET = "spark.tidewater.releaseSecret"
_SHOWN = {"email": "[email]", "ssn_like": "[ssn]", "phone": "[phone]"}
#: Free texts by table.
FREE_TEXTS = {"fact_returns": ("return_reason",), "policy_docs": ("title", "body")}


class PersonalDataLeft(ValueError):
    """An email address of a customer is still in what was about to be published."""


def person_token(email: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of an address, ignoring case and outer white space."""
    import hashlib
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def redact(text: Column) -> Column:
    """The text with every email address, phone number and social security number replaced; null stays null."""
    for name, pattern, any_case in PII_PATTERNS:
        text = F.regexp_replace(text, F.lit(("(?iU)" if any_case else "(?U)") + pattern), F.lit(_SHOWN[name]))
    return text


def released_customers(customers: DataFrame, secret: bytes) -> DataFrame:
    return customers.select("customer_key", person_token(F.col("email"), secret).alias("person_token"), "segment", "country_name",
                            "home_warehouse_key", F.trunc("signup_ts", "month").alias("signup_month"))


def addresses_left(customers: DataFrame, table: DataFrame) -> DataFrame:
    """Addresses of ``customers`` that stand in any text column of ``table``, in any case: ``column`` and ``email``.

    Only places around an ``@`` can hold an address.  Each is looked up by what stands before the ``@``,
    cut at every length that some customer's address has there; a match is then compared in full.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    known = customers.select(email.alias("email")).where(F.contains("email", F.lit("@"))).distinct().withColumn(
        "name", F.substring_index("email", "@", 1))
    sizes = known.agg(F.collect_set(F.char_length("name"))).first()[0]  # at most as many as an address has characters
    texts = [F.struct(F.lit(f.name).alias("column"), F.lower(f"`{f.name}`").alias("text"))
             for f in table.schema.fields if f.dataType.typeName() == "string"]
    if not texts or not sizes:
        return known.limit(0).select(F.lit("").alias("column"), "email")
    at = F.expr("transform(sequence(1, size(split(text, '@')) - 1), k -> char_length(substring_index(text, '@', k)) + 1)")
    places = (table.select(F.inline(F.array(*texts))).where(F.contains("text", F.lit("@")))
              .select("column", "text", F.explode(at).alias("at"))
              .select("*", F.explode(F.lit(sorted(sizes))).alias("size")).where(F.col("at") > F.col("size"))
              .withColumn("name", F.substring("text", F.col("at") - F.col("size"), F.col("size"))))
    whole = F.substring(F.col("text"), F.col("at") - F.col("size"), F.char_length("email")) == F.col("email")
    return places.join(known, "name").where(whole).select("column", "email")


def redacted_release(t: Tables, out: str, secret: bytes) -> DataFrame:
    """Write customers, returns and policy texts without personal data, publish them under ``out``, and return the customers.

    Raises ``PersonalDataLeft``, and publishes none of them, if the address of a customer is found in any.
    """
    released = {"dim_customer": released_customers(t.customers, secret)}
    released |= {name: t.raw(name).withColumns({c: redact(F.col(c)) for c in columns}) for name, columns in FREE_TEXTS.items()}
    staged = {name: job_dir(t.spark, f"release_staging/{name}", fresh=True) for name in released}
    for name, table in released.items():
        table.write.parquet(staged[name])
        left = addresses_left(t.customers, t.spark.read.parquet(staged[name])).select("column").distinct().collect()
        if left:
            raise PersonalDataLeft(f"{name}: {', '.join(sorted(r[0] for r in left))}")
    for name, path in staged.items():
        store.record(t.spark, out, name, path)
    return store.read_current(t.spark, out, "dim_customer")


def redacted_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Without a secret in the session's settings, tokens hold for this session only."""
    if not spark.conf.get(SECRET, None):
        spark.conf.set(SECRET, secrets.token_hex(32))
    return redacted_release(Tables(spark, root), job_dir(spark, "released"), spark.conf.get(SECRET).encode())
