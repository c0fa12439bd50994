"""Street gazetteer: postal register and postcode map to (street, parish), enriched with
street names from landed OpenStreetMap pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.text import compose_street, fold, normalize_area, postal_key
from postflow.operators.merge import drop_missing
from postflow.sources.landing import parse_pages, vget


def select_municipality(mapping: DataFrame, name: str) -> DataFrame:
    """Postcodes and raw parishes of one municipality (exact match)."""
    return mapping.where(F.col("municipality") == name).select("postal_code", "parish")


def apply_corrections(areas: DataFrame, fixes: DataFrame) -> DataFrame:
    """Drop every row of a corrected postcode, then add all corrections (also new keys).
    The corrections list is a curated lookup, broadcast behind a size check."""
    fx = fixes.select("postal_code", "area")
    kept = areas.join(fx.select("postal_code"), "postal_code", "left_anti")
    return kept.select("postal_code", "area").unionByName(fx)


def register_keys(register: DataFrame) -> DataFrame:
    """Register lines with their seven-digit ``postal_code`` and composed ``street``."""
    return register.withColumn("postal_code", postal_key("cp4", "cp3")).withColumn("street", compose_street())


def attach_areas(register: DataFrame, mapping: DataFrame) -> DataFrame:
    """Register lines joined to every map row of their postcode (two parishes, two rows)."""
    r = register.withColumn("postal_code", postal_key("cp4", "cp3")).where(F.col("postal_code").isNotNull())
    return r.join(mapping.where(F.col("postal_code").isNotNull()), "postal_code").select(
        "art_cod", "postal_code", "municipality", "parish"
    )


def build_gazetteer(register: DataFrame, mapping: DataFrame, fixes: DataFrame, additions: DataFrame,
                    municipality: str) -> DataFrame:
    """Distinct ``(street, area)`` of one municipality, with corrections and additions.

    The municipality's postcode map is small next to the register, so it is broadcast
    when its size allows; the register is scanned once, with the key derived in the scan
    stage."""
    areas = select_municipality(mapping, municipality).select("postal_code", normalize_area("parish").alias("area"))
    areas = apply_corrections(areas, fixes)
    lines = register_keys(register).where(F.col("postal_code").isNotNull()).select("postal_code", "street")
    joined = lines.join(areas, "postal_code").select("street", "area")
    streets = drop_missing(joined, nonnull=["area"], nonempty_cols=["street"])
    return add_curated_rows(streets, additions)


def add_curated_rows(streets: DataFrame, additions: DataFrame) -> DataFrame:
    """Add hand-listed streets, then remove exact duplicate (street, area) rows."""
    return streets.unionByName(additions.select("street", "area")).distinct()


def osm_street_names(pages: DataFrame, *beside: str) -> DataFrame:
    """Distinct ``(osm_area, street)``: named elements of usable OSM way pages. Page columns named
    in ``beside`` are kept, such as the run that landed the page."""
    osm = pages.where((F.col("platform") == "osm") & (F.col("kind") == "ways") & (F.col("http_status") == 200))
    p = parse_pages(osm).where(F.col("doc").isNotNull() & F.col("items").isNotNull())
    names = p.select(*beside, F.col("request_key").alias("osm_area"), F.explode_outer("items").alias("e")).select(
        *beside, "osm_area", vget("e", "$.tags.name").alias("street")
    )
    return names.where(F.col("street").isNotNull()).distinct()


def map_area_aliases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """OSM names mapped to parishes through the alias list (exact, many to one); areas
    without an alias never appear. The alias list is a curated lookup."""
    a = aliases.select(F.col("osm_name").alias("osm_area"), "area")
    return names.join(a, "osm_area").select(*names.columns, "area")


def merge_by_folded_name(pairs: DataFrame) -> DataFrame:
    """One row per (folded street, area), null area its own group, keeping the spelling
    lowest in code-point order."""
    return pairs.groupBy(fold("street").alias("_f"), "area").agg(F.min("street").alias("street")).select("street", "area")


def enrich(base: DataFrame, osm_pairs: DataFrame) -> DataFrame:
    """Base ``(street, area)`` plus OSM ``(street, area)`` merged by folded name."""
    return merge_by_folded_name(base.select("street", "area").unionByName(osm_pairs.select("street", "area")))


def enrich_by_run(base: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """What each run changes when the runs of ``run_pairs`` (``batch_id, street, area``) enrich
    ``base`` one after another, by ascending ``batch_id``: ``batch_id, street, area`` of the
    streets that a run adds and of those to which it brings a lower spelling.

    The result of a run is :func:`enrich` of ``base`` with the changes up to that run.
    """
    rows = base.select(F.lit(None).cast("bigint").alias("batch_id"), "street", "area").unionByName(
        run_pairs.select("batch_id", "street", "area"))
    lowest = rows.groupBy("batch_id", fold("street").alias("_f"), "area").agg(F.min("street").alias("street"))
    earlier = Window.partitionBy("_f", "area").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    known = lowest.withColumn("_known", F.min("street").over(earlier))
    changed = F.col("_known").isNull() | (F.col("street") < F.col("_known"))
    return known.where(F.col("batch_id").isNotNull() & changed).select("batch_id", "street", "area")


def blank_area_as_null(gazetteer: DataFrame) -> DataFrame:
    """A gazetteer read back from CSV has null where the writer had ''; use that form."""
    return gazetteer.withColumn("area", F.when(F.col("area") != "", F.col("area")))


def area_counts(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.groupBy("area").agg(F.count(F.lit(1)).cast("bigint").alias("streets"))


def area_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.where(F.col("area").isNotNull()).groupBy("area").agg(F.count(F.lit(1)).alias("_b"))
    a = after.where(F.col("area").isNotNull()).groupBy("area").agg(F.count(F.lit(1)).alias("_a"))
    j = a.join(b, "area", "left")
    before_n = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return j.select("area", before_n.alias("before"), F.col("_a").cast("bigint").alias("after"),
                    (F.col("_a") - before_n).cast("bigint").alias("added"))


def _one_letter_keys(names: DataFrame, whole: str, cut: str) -> DataFrame:
    """``names`` once for each key under which a name with one letter more, less or replaced is
    found: the name itself, and the name without each of its letters, alone and with its place."""
    name = F.col("folded")
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def without(i):
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
        return F.array(F.concat(F.lit(cut), rest), F.concat(i.cast("string"), F.lit(":"), rest))

    keys = F.concat(F.array(F.concat(F.lit(whole), name)), F.flatten(F.transform(places, without)))
    return names.withColumn("key", F.explode(F.array_distinct(keys)))


def spelling_matches(map_streets: DataFrame, register: DataFrame) -> DataFrame:
    """Map streets that no register street of their area matches, with each register street
    whose folded name differs by exactly one letter: ``map_street, map_area, street, area,
    same_area``. Both inputs hold ``street, area``.

    Names that differ by one letter are equal once that letter is left out, so an equi-join
    finds them all, and names are never compared with each other.
    """
    known = register.select("street", "area", fold("street").alias("folded")).distinct()
    drawn = map_streets.select("street", "area", fold("street").alias("folded")).distinct()
    open_ = drawn.join(known, ["folded", "area"], "left_anti").select(
        F.col("street").alias("map_street"), F.col("area").alias("map_area"), "folded")
    # One side's whole name meets the other side's shortened one.
    left = _one_letter_keys(open_, "a:", "b:").withColumnRenamed("folded", "map_folded")
    pairs = left.join(_one_letter_keys(known, "b:", "a:"), "key").where("map_folded <> folded")
    return pairs.select("map_street", "map_area", "street", "area", F.col("map_area").eqNullSafe(F.col("area")).alias("same_area")).distinct()
