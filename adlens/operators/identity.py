"""Identity resolution: link device IDs that co-occur on log rows.

A row's IDs (all-IDs convention) form a star from its first ID to each of
its IDs. Connected components over those edges are identities, labelled by
their smallest ID. Tags never enter the component loop: each row is joined to
its component label by its first ID, and its tags are summed by that label.

Placeholder IDs shared by many handsets merge them into one identity; that
is the defined result. ``shared_device_ids`` finds such IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.ids import all_user_ids, has_device_id
from adlens.operators.components import connected_components
from adlens.operators.joins import small_side, small_sides
from adlens.operators.tagging import base_tags, dictionary_names, event_tag_rows, stop_word_keys
from adlens.session import work_folder, write_and_reload


def row_ids(events: DataFrame, keep: tuple[str, ...] = ("sessionid",), all_rows: bool = False) -> DataFrame:
    """Rows that carry an ID: ``*keep, user_ids`` (non-empty array), or ``all_rows``."""
    rows = events if all_rows else events.where(has_device_id())
    return rows.select(*keep, all_user_ids().alias("user_ids"))


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs: each row's first ID to each of its IDs."""
    ids = row_ids(events, keep=())
    return ids.select(F.col("user_ids")[0].alias("src"), F.explode("user_ids").alias("dst")).distinct()


def device_components(events: DataFrame) -> DataFrame:
    """``id, component`` for every distinct device ID.

    The distinct star edges are written once, so the component rounds and
    the final vertex list read that table instead of scanning the log twice.
    """
    spark = events.sparkSession
    edges = write_and_reload(identity_edges(events), f"{work_folder(spark, 'device-edges')}/edges")
    return connected_components(edges, vertices=edges.select(F.col("dst").alias("id")))


def identity_vertices(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``sessionid, id, pos, tags`` per (row, ID).

    Only a row's first ID (``pos`` 0) carries a payload: every ID of the row
    at weight 0 plus the row's event tags, sorted by tag then weight, so a
    row is never counted once per ID.

    Keyword stop words are removed with one join on the exploded keywords,
    after which each row is reassembled by a row key taken at the scan.
    """
    # The key is taken on the scan, before any join, so a retried task gives
    # its rows the same keys.
    keyed = row_ids(events, keep=tuple(_TAG_INPUTS)).withColumn("row_key", F.monotonically_increasing_id())
    names, stop_keys = small_sides(dictionary_names(dictionary), stop_word_keys(stop_words))
    ev = keyed.join(names, "appid", "left")
    rows = ev.select(
        "row_key",
        "sessionid",
        "user_ids",
        F.concat(T.id_tags(F.col("user_ids")), base_tags()).alias("tags"),
        F.explode_outer(T.keyword_candidates()).alias("kw"),
    )
    stops = stop_keys.withColumnRenamed("kw", "stop")
    marked = rows.join(stops, rows["kw"] == stops["stop"], "left")
    kept_kw = F.when(F.col("stop").isNull() & F.col("kw").isNotNull(), F.concat(F.lit("K"), F.col("kw")))
    per_row = marked.groupBy("row_key").agg(
        F.first("sessionid").alias("sessionid"),
        F.first("user_ids").alias("user_ids"),
        F.first("tags").alias("tags"),
        F.collect_list(kept_kw).alias("keywords"),
    )
    full = F.array_sort(F.concat(F.col("tags"), F.transform("keywords", lambda k: T.tag(k))))
    exploded = per_row.select("sessionid", full.alias("all_tags"), F.posexplode("user_ids").alias("pos", "id"))
    return exploded.select(
        "sessionid",
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos") == 0, F.col("all_tags")).otherwise(T.no_tags()).alias("tags"),
    )


# Columns the tag rules read (plus the row's session id).
_TAG_INPUTS = [
    "sessionid", "adspacetype", "adspacetypename", "adplatformproviderid", "appid", "appname", "client",
    "networkmannername", "ispid", "keywords", "provincename", "cityname",
]


def unified_profiles(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame, extra_rules: Sequence[Column] = ()) -> DataFrame:
    """``user_id, tag, weight`` per identity (component label).

    ``extra_rules`` are further tag generators over the columns of ``events``,
    as in ``event_tag_rows``.

    Rows are joined to the component labels before their tags are unrolled, as a
    row is far smaller than its tags with an ID each; member IDs are added as
    weight-0 tags.
    """
    firsts = events.withColumn("first_id", F.get(all_user_ids(), F.lit(0))).where(F.col("first_id").isNotNull())
    comps = device_components(events)
    people = firsts.join(comps, firsts["first_id"] == comps["id"])
    tag_rows = event_tag_rows(people, dictionary, stop_words, keep=["component"], extra_rules=extra_rules)
    labelled = tag_rows.withColumnRenamed("component", "user_id")
    members = comps.select(F.col("component").alias("user_id"), F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return labelled.unionByName(members).groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def component_sizes(events: DataFrame) -> DataFrame:
    """``user_id, ids, events`` per identity."""
    comps = device_components(events)
    ids = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    rows = row_ids(events, keep=()).groupBy(F.col("user_ids")[0].alias("first_id")).agg(F.count(F.lit(1)).alias("n"))
    per_comp = rows.join(comps, rows["first_id"] == comps["id"]).groupBy("component").agg(F.sum("n").alias("events"))
    return ids.join(per_comp, "component", "left").select(
        F.col("component").alias("user_id"), "ids", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def id_sets(events: DataFrame) -> DataFrame:
    """``user_ids, events``: each distinct ID set of a row with its number of rows. Written once, as
    callers find placeholders in it, link people by it and look rows up in it."""
    sets = row_ids(events, keep=()).groupBy("user_ids").agg(F.count(F.lit(1)).alias("events"))
    return write_and_reload(sets, f"{work_folder(events.sparkSession, 'id-sets')}/sets")


def shared_device_ids(events: DataFrame, min_linked: int = 20) -> DataFrame:
    """IDs that share rows with at least ``min_linked`` distinct other IDs:
    ``id, linked_ids, events``."""
    return _shared_ids(id_sets(events), min_linked)


def _shared_ids(sets: DataFrame, min_linked: int = 20) -> DataFrame:
    """``shared_device_ids`` from the ``id_sets`` of the log.

    An ID has at most as many distinct partners as partners in all of its sets, repeats included. Only
    IDs that reach ``min_linked`` that way are paired, within a set (at most 15 IDs). Distinct pairs are
    found with a grouped aggregation keyed on both IDs, so a hub's pairs spread over all tasks.
    """
    members = sets.select(F.explode("user_ids").alias("id"), "user_ids", "events")
    per_id = members.groupBy("id").agg(F.sum("events").alias("events"), F.sum(F.size("user_ids") - 1).alias("partners"))
    often = per_id.where(F.col("partners") >= min_linked).select("id", "events")
    often = small_side(write_and_reload(often, f"{work_folder(sets.sparkSession, 'often-linked')}/ids"))
    pairs = members.select("id", "user_ids").join(often.select("id"), "id").select("id", F.explode("user_ids").alias("other"))
    linked = pairs.where(F.col("id") != F.col("other")).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("linked_ids"))
    return linked.where(F.col("linked_ids") >= min_linked).join(often, "id").select("id", "linked_ids", "events")


def placeholder_ids(sets: DataFrame) -> DataFrame:
    """``id``: the IDs of ``shared_device_ids``, from the ``id_sets`` of the log. Written once, as callers leave them
    out in several places."""
    return small_side(write_and_reload(_shared_ids(sets).select("id"), f"{work_folder(sets.sparkSession, 'placeholders')}/ids"))


def ids_without_placeholders(events: DataFrame) -> DataFrame:
    """``user_ids, ids``: each distinct ID set of a row with what is left of it
    once the IDs of ``shared_device_ids`` are taken out; sets of placeholders
    alone are left out. Written once, as callers link and look up by it."""
    sets = id_sets(events)
    return write_and_reload(_without(sets, placeholder_ids(sets)), f"{work_folder(events.sparkSession, 'linking-sets')}/sets")


def _without(sets: DataFrame, placeholders: DataFrame) -> DataFrame:
    members = sets.select("user_ids", F.explode("user_ids").alias("id"))
    # A set has at most as many IDs as a row has ID columns.
    return members.join(placeholders, "id", "left_anti").groupBy("user_ids").agg(F.array_sort(F.collect_set("id")).alias("ids"))


def star_edges(id_sets: DataFrame) -> DataFrame:
    """``src, dst``: each set's first ID to each of its IDs."""
    return id_sets.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))


def campaign_reach_frequency(events: DataFrame) -> DataFrame:
    """``adorderid, frequency, people``: how many linked identities saw an ad
    order exactly ``frequency`` times. Placeholder IDs link nobody; an
    impression with no other ID is not counted.

    Impressions are counted per order and ID set before any join.
    """
    sets = ids_without_placeholders(events)
    people = connected_components(star_edges(sets))
    shown = events.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1) & (F.col("adorderid") != 0))
    counts = row_ids(shown, keep=("adorderid",)).groupBy("adorderid", "user_ids").agg(F.count(F.lit(1)).alias("n"))
    by_id = counts.join(sets, "user_ids").groupBy("adorderid", F.col("ids")[0].alias("id")).agg(F.sum("n").alias("n"))
    seen = by_id.join(people, "id").groupBy("adorderid", "component").agg(F.sum("n").alias("frequency"))
    return seen.groupBy("adorderid", "frequency").agg(F.count(F.lit(1)).alias("people"))


def linked_people(sets: DataFrame, placeholders: DataFrame, store: DataFrame) -> DataFrame:
    """``id, component``: each ID of the log and each ``user_id`` of stored daily profiles (``user_id, day, tags``)
    with the smallest ID of its person.

    IDs are linked by sharing a log row (``id_sets``) and by a stored profile that lists them
    as members (tags of weight 0). Placeholder IDs (``placeholder_ids``) link nothing.
    """
    members = _profile_tags(store).where("weight = 0").select(F.col("user_id").alias("src"), F.col("tag").alias("dst")).distinct()
    members = members.join(placeholders.withColumnRenamed("id", "src"), "src", "left_anti")
    members = members.join(placeholders.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst")
    alone = store.select(F.col("user_id").alias("src"), F.col("user_id").alias("dst"))
    edges = star_edges(_without(sets, placeholders)).unionByName(members).unionByName(alone).distinct()
    return connected_components(write_and_reload(edges, f"{work_folder(sets.sparkSession, 'people-edges')}/edges"))


def _profile_tags(store: DataFrame) -> DataFrame:
    rows = store.select("user_id", "day", F.inline("tags"))
    return rows.where(F.col("tag").isNotNull() & F.col("weight").isNotNull())


def profile_history(events: DataFrame, store: DataFrame) -> DataFrame:
    """``user_id, day, tag, weight``: stored daily profiles (``user_id, day,
    tags``) summed per linked identity, which is named by its smallest ID."""
    sets = id_sets(events)
    labels = linked_people(sets, placeholder_ids(sets), store)
    # Whole profiles are joined, as their tags unrolled would each carry the ID.
    labelled = store.join(labels, store["user_id"] == labels["id"]).select(F.col("component").alias("user_id"), "day", "tags")
    return _profile_tags(labelled).groupBy("user_id", "day", "tag").agg(F.sum("weight").alias("weight"))


def ids_to_erase(sets: DataFrame, store: DataFrame, requests: DataFrame) -> DataFrame:
    """``person, id``: all IDs of each person whom a request names by any of them (``user_id``). A request by a
    placeholder ID names nobody. ``sets`` are the ``id_sets`` of the log."""
    placeholders = placeholder_ids(sets)
    asked = small_side(requests.select(F.col("user_id").alias("id")).distinct().join(placeholders, "id", "left_anti"))
    people = linked_people(sets, placeholders, store).withColumnRenamed("component", "person")
    persons = write_and_reload(people.join(asked, "id").select("person").distinct(), f"{work_folder(sets.sparkSession, 'asked')}/persons")
    return people.join(small_side(persons), "person").select("person", "id")


def id_sets_of_people(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``user_ids, person, events``: those of the log's ``id_sets`` that hold one of ``ids`` (``person, id``). All of a
    set's IDs but placeholders are of one person."""
    members = sets.select("user_ids", "events", F.explode("user_ids").alias("id"))
    return members.join(small_side(ids), "id").select("user_ids", "person", "events").distinct()


def erasure_receipt(sets: DataFrame, store: DataFrame, ids: DataFrame) -> DataFrame:
    """``user_id, log_rows, profiles``: how many log rows and stored profiles hold the IDs of each person of ``ids``.
    ``sets`` are the persons' own, as ``id_sets_of_people`` finds them."""
    rows = sets.select("person", F.col("events").alias("log_rows"))
    profiles = store.select(F.col("user_id").alias("id"), F.lit(1).alias("profiles")).join(small_side(ids), "id").select("person", "profiles")
    both = ids.select("person").distinct().unionByName(rows, allowMissingColumns=True).unionByName(profiles, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return both.groupBy(F.col("person").alias("user_id")).agg(total("log_rows"), total("profiles"))
