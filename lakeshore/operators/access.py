"""Redaction, row filters, masks and privilege reports.

These shape what a reader sees; they are not a security boundary (anyone
who can read the files can bypass them). Membership is resolved once per
query into a literal, so Catalyst folds the conditions away and the
remaining filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage

REDACTED = "REDACTED"


def group_members(memberships: DataFrame) -> DataFrame:
    """Every member of every group, also through nested groups: ``group_id``, ``member_id``, ``levels``.

    ``levels`` is the least number of memberships between the two. Each round
    adds the groups one level further out and is written to the shared folder;
    there are as many rounds as groups are nested. Groups may contain each
    other, and none is listed as its own member.
    """
    spark = memberships.sparkSession
    direct = memberships.where("group_id <> member_id").select("group_id", "member_id").distinct()
    outer = direct.select(F.col("member_id").alias("inner_id"), F.col("group_id").alias("outer_id"))
    levels = 1
    found = latest = cut_lineage(direct.withColumn("levels", F.lit(levels)), spark, "members")
    while not latest.isEmpty():
        levels += 1
        wider = (latest.join(outer, F.col("group_id") == F.col("inner_id"))
                 .select(F.col("outer_id").alias("group_id"), "member_id").where("group_id <> member_id").distinct())
        new = wider.join(found, ["group_id", "member_id"], "left_anti")
        latest = cut_lineage(new.withColumn("levels", F.lit(levels)), spark, "members")
        found = found.union(latest)
    return found


def is_member(members: DataFrame, principal_id: int, group_id: int) -> bool:
    """Does the reader belong to the group? ``members`` comes from :func:`group_members`."""
    return not members.where((F.col("member_id") == principal_id) & (F.col("group_id") == group_id)).isEmpty()


def redact(col: Column, member: bool) -> Column:
    """The text ``REDACTED`` for members; the value as text for everyone else."""
    return F.lit(REDACTED) if member else col.cast("string")


def restrict_rows(df: DataFrame, member: bool, predicate: Column | str) -> DataFrame:
    """Members see only rows meeting ``predicate``; others see every row."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(pred) if member else df


def mask_suffix(col: Column, keep: int = 2) -> Column:
    """Stars for all but the last ``keep`` characters (length kept); short values stay whole."""
    text = col.cast("string")
    return F.concat(F.repeat(F.lit("*"), F.length(text) - keep), F.right(text, F.lit(keep)))


def mask_for(col: Column, member: bool, keep: int = 2) -> Column:
    return mask_suffix(col, keep) if member else col.cast("string")


def latest_grants(events: DataFrame) -> DataFrame:
    """Privileges in force: those whose latest event (by ``event_id``) is a grant, with its time.

    ``max_by`` aggregates map-side, so a busy object is not sorted in one task.
    """
    keys = ["principal_id", "object_id", "privilege"]
    last = events.groupBy(*keys).agg(F.max_by(F.struct("action", "event_time"), "event_id").alias("last"))
    return last.where("last.action = 'GRANT'").select(*keys, F.col("last.event_time").alias("granted_at"))


def _sound_views(objects: DataFrame, readable: DataFrame, view_sources: DataFrame) -> DataFrame:
    """Views that work: their owner can read every source, and sources that are views work themselves."""
    spark = objects.sparkSession
    views = objects.where("object_type = 'view'").select(F.col("object_id").alias("view_id"), F.col("owner_id").alias("principal_id"))
    links = view_sources.select("view_id", "source_id").distinct().join(views, "view_id")
    allowed = readable.select("principal_id", F.col("object_id").alias("source_id"), F.lit(True).alias("allowed"))
    links = cut_lineage(links.join(allowed, ["principal_id", "source_id"], "left").select("view_id", "source_id", "allowed"), spark, "view-links")
    sound = objects.where("object_type = 'table'").select("object_id")
    done = 0
    while True:
        waiting = links.join(sound, links.source_id == sound.object_id, "left").where("object_id is null or allowed is null")
        good = cut_lineage(views.select("view_id").join(waiting, "view_id", "left_anti"), spark, "sound-views")
        if (count := good.count()) == done:
            return good.select(F.col("view_id").alias("object_id"))
        done = count
        sound = objects.where("object_type = 'table'").select("object_id").union(good)


def effective_read_access(objects: DataFrame, grants: DataFrame, members: DataFrame, view_sources: DataFrame) -> DataFrame:
    """Which principals can read which tables and views, and by what ``path`` (owner or grant).

    A principal reads an object that it owns, or on which it holds SELECT
    while holding USAGE on, or owning, the object's schema and catalog; all of
    these also through its groups. A view reads its sources with its owner's
    rights: its readers need no grant on them, but nobody can read a view
    whose owner has lost access to a source, or whose sources form a circle.

    ``grants`` comes from :func:`latest_grants`, ``members`` from :func:`group_members`.
    """
    spark = objects.sparkSession
    objects = objects.distinct()

    def with_members(held: DataFrame) -> DataFrame:
        through = held.join(members, held.principal_id == members.group_id).select(F.col("member_id").alias("principal_id"), "object_id", "privilege")
        return held.unionByName(through).distinct()

    owned = objects.select(F.col("owner_id").alias("principal_id"), "object_id", F.lit("OWN").alias("privilege"))
    held = cut_lineage(with_members(grants.select("principal_id", "object_id", "privilege").unionByName(owned)), spark, "held")
    usage = held.where("privilege in ('USAGE', 'OWN')").select("principal_id", F.col("object_id").alias("parent_id")).distinct()
    data = objects.where("object_type in ('table', 'view')").select("object_id", "object_name", "object_type", "parent_id")
    schemas = objects.where("object_type = 'schema'").select(F.col("object_id").alias("parent_id"), F.col("parent_id").alias("catalog_id"))
    granted = (held.where("privilege = 'SELECT'").join(data, "object_id").join(usage, ["principal_id", "parent_id"])
               .join(schemas, "parent_id").join(usage.withColumnRenamed("parent_id", "catalog_id"), ["principal_id", "catalog_id"]))
    own = held.where("privilege = 'OWN'").join(data, "object_id")
    columns = ["principal_id", "object_id", "object_name", "object_type"]
    readable = own.select(*columns, F.lit("owner").alias("path")).union(granted.select(*columns, F.lit("grant")))
    readable = cut_lineage(readable.groupBy(*columns).agg(F.max("path").alias("path")), spark, "readable")
    sound = _sound_views(objects, readable, view_sources)
    return readable.where("object_type = 'table'").union(readable.join(sound, "object_id", "left_semi").select(*readable.columns))
