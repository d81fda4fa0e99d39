"""Listener accounts: merging those of one person, and data without personal details."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog, table_path
from melodia.functions.text import lower_ascii, trim_white_space
from melodia.operators.components import connected_components
from melodia.operators.joins import skewed_join
from melodia.plans.mutations import Change
from melodia.sources.parquet import write_marker


def merge_duplicate_listeners(cat: MusicCatalog) -> tuple[DataFrame, Change]:
    """Merge accounts that share an email or a phone number, directly or through others.

    Emails are compared without outer white space and letter case, phone numbers by
    their digits, with a leading 8 of eleven read as 7.  Returns one row per merged id
    (``person_id``, ``kept_id``, ``group_size``) and the change: one row per listener,
    that of the smallest id, and links that point to it.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(digits.rlike("^8[0-9]{10}$"), F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    email = lower_ascii(trim_white_space(F.col("email")))
    contacts = F.explode(
        F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (("email", email), ("phone", phone))])
    )
    people = cat.raw("person").where("id is not null").select("id", contacts.alias("contact")).where("contact.value != ''")
    # Every account is linked to the first one with its contact, never to all others.
    first = people.groupBy("contact").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v != last").drop("last")
    links = skewed_join(people.distinct(), first, "contact", row_id="id").select(F.col("id").alias("u"), "v").where("u != v")
    links = links.distinct().checkpoint()
    groups = connected_components(links.select(F.explode(F.array("u", "v")).alias("id")), links).checkpoint()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    merged = groups.join(sizes, "component").select(
        F.col("id").alias("person_id"), F.col("component").alias("kept_id"), "group_size"
    )
    moved = merged.where("person_id != kept_id").select("person_id", "kept_id")

    new = {"person": cat.table("person").join(moved.withColumnRenamed("person_id", "id"), "id", "left_anti")}
    for name in ("person_playlist", "person_album"):
        links = cat.raw(name)
        kept = skewed_join(links, moved, "person_id", "left", row_id="id")
        new[name] = kept.withColumn("person_id", F.coalesce("kept_id", "person_id")).select(*links.columns)
    changes = moved.select(
        F.lit("person").alias("table_name"), F.col("person_id").alias("row_id"), F.lit("deleted").alias("action")
    )
    return merged, Change(cat.replace(**new), changes, changed=frozenset(new))


MERGE_DUPLICATE_LISTENERS_SQL = r"""
WITH RECURSIVE d AS (SELECT DISTINCT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
                            lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email FROM person),
     c AS (SELECT id, 'e' || email AS contact FROM d WHERE email <> '' UNION
           SELECT id, 'p' || CASE WHEN phone LIKE '8%' AND length(phone) = 11 THEN '7' || phone[2:] ELSE phone END
           FROM d WHERE phone <> ''),
     e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM c AS a JOIN c AS b USING (contact) WHERE a.id <> b.id),
     r AS (SELECT a AS id, a AS other FROM e UNION SELECT r.id, e.b FROM r JOIN e ON r.other = e.a)
SELECT id AS person_id, min(other) AS kept_id, count(*) AS group_size FROM r GROUP BY id
"""


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text column, in hexadecimal digits."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonymise_listeners(cat: MusicCatalog, folder: str, secret: str) -> DataFrame:
    """Write listener data that analysts may have to ``folder``; returns one row per listener.

    Person ids become ``listener_key``, a keyed hash that cannot be computed without
    ``secret``.  Of the person table only that key and the email's domain are written;
    both link tables keep their columns, with the key in place of the id.  The result
    counts each listener's playlists and favourite albums in the written tables.  Query
    plans hold the secret, so Spark's event logs need the same protection as it does.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    spark = cat.raw("person").sparkSession
    domain = lower_ascii(trim_white_space(F.substring_index("email", "@", -1)))
    domain = F.when(F.contains("email", F.lit("@")) & (domain != ""), domain)
    key = lambda column: keyed_hash(F.col(column).cast("string"), secret).alias("listener_key")
    people = cat.table("person", "email").where("id is not null").select(key("id"), domain.alias("email_domain"))
    # Stored by key, so that the order of rows tells nothing about ids.
    people.repartitionByRange("listener_key").sortWithinPartitions("listener_key").write.parquet(table_path(folder, "person"))
    result = spark.read.parquet(table_path(folder, "person"))
    for name, column, count in (
        ("person_playlist", "playlist_id", "playlists"),
        ("person_album", "album_id", "favourite_albums"),
    ):
        cat.raw(name).select("id", key("person_id"), column).write.parquet(table_path(folder, name))
        links = spark.read.parquet(table_path(folder, name)).groupBy("listener_key").agg(F.count_distinct(column).alias(count))
        result = result.join(links, "listener_key", "left")
    write_marker(spark, folder)
    return result.fillna(0, ["playlists", "favourite_albums"])


# Without the keys, which depend on the secret.
PSEUDONYMISE_LISTENERS_SQL = r"""
WITH p AS (SELECT DISTINCT id, email FROM person)
SELECT CASE WHEN email LIKE '%@%' THEN
         nullif(lower(regexp_replace(regexp_replace(email, '^.*@', '', 's'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') END,
       (SELECT count(DISTINCT playlist_id) FROM person_playlist l WHERE l.person_id = p.id),
       (SELECT count(DISTINCT album_id) FROM person_album l WHERE l.person_id = p.id)
FROM p
"""
