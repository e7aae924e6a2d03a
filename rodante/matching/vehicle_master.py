"""Entity resolution for the vehicle dimension: merge members that describe the same real vehicle.

1. Members that differ only in case, accents, punctuation, year format or a trailing note are
   normalized to one *description*.
2. A description that is the most frequent in some subcategory, with more than one fact row there, is
   *established*. Two established descriptions never merge: real models often differ by only a letter.
3. Any other description may merge into one more frequent, non-conflicting description: the most
   frequent in its subcategory or, failing that, one that differs only by a typo or a missing attribute.

Because a description merges into at most one other, an ambiguous one (e.g. with no model year) cannot
transitively link two different vehicles.
"""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    get,
    inline,
    length,
    levenshtein,
    lit,
    lpad,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rodante import settings
from rodante.functions.text import NULL_TOKENS, clean, fingerprint, strip_accents
from rodante.operators.components import connected_components, relabel
from rodante.operators.lookup import lookup
from rodante.operators.ordered import number_rows
from rodante.operators.rows import first_per_key, select_once, union_all
from rodante.operators.sizing import Measured, materialize
from rodante.operators.spelling import single_edit_edges
from rodante.plans.star import FACT, VEHICULO
from rodante.registry.fields import VEHICLE_FIELDS
from rodante.session import map_concurrently
from rodante.sources.tables import replace_table, table_location

MAP_TABLE = "VEHICLE_MASTER_MAP"
MASTER_TABLE = f"{VEHICULO.name}_MASTER"
REPOINTED_FACT_TABLE = f"{FACT}_MASTER"

KEY = VEHICULO.key
NOTE_PATTERN = r"(?s)\s(?:OBS|OBSERVACION(?:ES)?|NOTAS?|NOTES?)\s*[:.].*"

# Without support from a shared subcategory, a merge target needs this many times the source's fact rows.
DOMINANCE_RATIO = 3

_NORMALIZED_COLUMNS = [f"{name}_form" for name in VEHICLE_FIELDS]
_COMPARISON_COLUMNS = [*_NORMALIZED_COLUMNS, "family"]


def _words(text: Column) -> Column:
    """Extract the alphanumeric words of a cleaned text, after stripping accents and any trailing note."""
    value = when(~text.isin(sorted({token.upper() for token in NULL_TOKENS})), text)
    return regexp_extract_all(
        regexp_replace(strip_accents(value), NOTE_PATTERN, ""), lit(r"[\p{L}\p{N}]+"), 0
    )


def _with_normalized_attributes(members: DataFrame) -> DataFrame:
    """Add each attribute's concatenated words (null if it has none), and the model's first word as `family`."""
    # Spreadsheets also write the model year 2024 as `24` and `2024.0`.
    year = regexp_extract("anio_modelo", r"\A\s*(\d\d|\d{4})(?:\.0+)?\s*\z", 1)
    full_year = when(year != "", lpad(year, 4, "20")).otherwise(col("anio_modelo"))
    attributes = array(
        *[full_year if name == "anio_modelo" else name for name in VEHICLE_FIELDS]
    )
    words = transform(transform(attributes, clean), _words)
    normalized = {
        name: expr(f"nullif(array_join(words[{index}], ''), '')")
        for index, name in enumerate(_NORMALIZED_COLUMNS)
    }
    family = get(col("words")[VEHICLE_FIELDS.index("modelo")], 0)
    return (
        select_once(members, "*", words.alias("words"))
        .withColumns({**normalized, "family": family})
        .drop("words")
    )


def _rank_descriptions(members: DataFrame, brand_sheet: DataFrame) -> Measured:
    """Return the distinct descriptions with their most frequent member, ranked as `id` from most to least reliable."""
    normalized_brand = array_join(_words(clean(col("marca"))), "").alias("marca_form")
    brands = brand_sheet.select(normalized_brand).dropna().distinct()
    grouped = members.groupBy(*_NORMALIZED_COLUMNS).agg(
        F.sum("fact_rows").alias("facts"),
        min_by(struct(KEY, "family"), struct(-col("fact_rows"), KEY)).alias(
            "commonest"
        ),
    )
    flagged = lookup(
        grouped, brands.withColumn("is_listed", lit(True)), ["marca_form"]
    ).fillna(False)
    null_count = reduce(
        add, [col(name).isNull().cast("int") for name in _NORMALIZED_COLUMNS]
    )
    sort_key = struct(
        -col("facts"), null_count, ~col("is_listed"), col("commonest")[KEY]
    )
    ranked = number_rows(flagged.withColumn("distrust", sort_key), ["distrust"], "id")
    return materialize(
        ranked.select("id", *_NORMALIZED_COLUMNS, "facts", "is_listed", "commonest.*")
    )


def _block_leader_edges(descriptions: DataFrame) -> DataFrame:
    """Build edges to the dominant description of each block, blocking on six of the seven attributes at a time.

    A brand has many models, so models are also blocked by their sorted letters, a key that is
    unaffected by transpositions.
    """

    def build_block(excluded_column: str, extra_key: Column) -> Column:
        key_columns = [name for name in _NORMALIZED_COLUMNS if name != excluded_column]
        return struct(
            fingerprint(extra_key, *key_columns).alias("block"),
            col(excluded_column).isNotNull().alias("is_stated"),
        )

    sorted_letters = array_join(sort_array(split("modelo_form", "")), "")
    blocks = [
        build_block("modelo_form", sorted_letters),
        *[build_block(name, lit(name)) for name in _NORMALIZED_COLUMNS],
    ]
    blocked = descriptions.select(col("id").alias("a"), "facts", inline(array(*blocks)))
    leaders = (
        blocked.where("is_stated")
        .groupBy("block")
        .agg(
            F.min("a").alias("b"), (F.max("facts") / (F.sum("facts") + 1)).alias("lead")
        )
        .where(col("lead") >= DOMINANCE_RATIO / (DOMINANCE_RATIO + 1))
    )
    return lookup(blocked, leaders.drop("lead"), ["block"], "inner").select("a", "b")


def _fuzzy_match_flags() -> Column:
    """For each of `_COMPARISON_COLUMNS`, flag whether a pair is within the edit distance limit and whether its digits match."""

    def compare(source: Column, target: Column) -> Column:
        max_distance = when(length(target) >= 5, 2).otherwise(1)
        return struct(
            levenshtein(source, target, 2).between(0, max_distance).alias("is_near"),
            (
                regexp_replace(source, r"\D", "") == regexp_replace(target, r"\D", "")
            ).alias("keeps_digits"),
        )

    return zip_with(
        *[
            array(*[f"{side}_{name}" for name in _COMPARISON_COLUMNS])
            for side in ("own", "other")
        ],
        compare,
    )


def _match_reason() -> Column:
    """Return the reason a pair's `own` description can merge into its `other` one, or null if they conflict."""
    shares_category = col("shared_facts") > 0

    def is_fuzzy_match(name: str) -> Column:
        flags = col("slips")[_COMPARISON_COLUMNS.index(name)]
        digits_ok = (
            flags.keeps_digits
            if name == "anio_modelo_form"
            else flags.keeps_digits | shares_category
        )
        return coalesce(flags.is_near & digits_ok, lit(False))

    def is_compatible(name: str) -> Column:
        return col(f"own_{name}").isNull() | is_fuzzy_match(name)

    brand_conflict = expr(
        "own_is_listed AND other_is_listed AND own_marca_form != other_marca_form"
    )
    is_eligible = (
        shares_category | (col("other_facts") >= DOMINANCE_RATIO * col("own_facts"))
    ) & ~brand_conflict
    non_model_match = reduce(
        and_,
        [is_compatible(name) for name in _NORMALIZED_COLUMNS if name != "modelo_form"],
        is_eligible,
    )
    has_typo = expr(
        " OR ".join(f"own_{name} != other_{name}" for name in _NORMALIZED_COLUMNS)
    )
    return when(
        non_model_match & is_compatible("modelo_form"),
        when(has_typo, "typo").otherwise("missing_attribute"),
    ).when(
        non_model_match & shares_category & is_fuzzy_match("family"), "renamed_model"
    )


def _match_descriptions(descriptions: Measured, usage: DataFrame) -> DataFrame:
    """Return each matched description `a` with its merge target `b` and the `match_reason`."""
    usage = materialize(
        usage.groupBy("categoria", "id").agg(F.sum("count").alias("shared_facts"))
    ).frame
    category_leaders = materialize(
        usage.groupBy("categoria").agg(
            min_by("id", struct(-col("shared_facts"), "id")).alias("b"),
            F.max("shared_facts").alias("support"),
        )
    )
    established = (
        category_leaders.frame.where(col("support") > 1)
        .select(col("b").alias("a"))
        .distinct()
    )

    with_model = descriptions.frame.where(col("modelo_form").isNotNull())
    candidates = union_all(
        [
            lookup(
                usage.withColumnRenamed("id", "a"),
                category_leaders.select("categoria", "b"),
                ["categoria"],
            ),
            _block_leader_edges(descriptions.frame),
            single_edit_edges(
                with_model,
                "id",
                "modelo_form",
                within=[name for name in _NORMALIZED_COLUMNS if name != "modelo_form"],
            ),
        ]
    )
    pairs = (
        lookup(candidates.where(col("b") < col("a")), established, ["a"], "left_anti")
        .groupBy("a", "b")
        .agg(coalesce(F.sum("shared_facts"), lit(0)).alias("shared_facts"))
    )
    pairs = pair_keys = materialize(pairs).frame
    for join_key, side in (("a", "own"), ("b", "other")):
        aliases = {
            f"{side}_{name}": name
            for name in (*_COMPARISON_COLUMNS, "facts", "is_listed")
        }
        pairs = lookup(
            pairs,
            descriptions.select(**{join_key: "id"}, **aliases),
            [join_key],
            keys_from=pair_keys,
        )
    pairs = select_once(pairs, "*", _fuzzy_match_flags().alias("slips"))
    classified = pairs.select(
        "a",
        "b",
        _match_reason().alias("match_reason"),
        (-col("shared_facts")).alias("doubt"),
    )
    return first_per_key(
        classified.where(col("match_reason").isNotNull()), ["a"], ["doubt", "b"]
    ).drop("doubt")


def resolve_vehicles(
    vehicles: Measured, fact: DataFrame, brand_sheet: DataFrame
) -> DataFrame:
    """Return every vehicle member with its `master_key`, the `match_reason` and the master's attributes."""
    usage = materialize(fact.groupBy(KEY, "categoria").count()).frame
    with_counts = vehicles.frame.join(
        usage.groupBy(KEY).agg(F.sum("count").alias("fact_rows")), KEY, "left"
    )
    # Repartition because a stored dimension may be a single file, and normalization is the most expensive step.
    repartitioned = with_counts.fillna(0, ["fact_rows"]).repartition(
        settings.get_shuffle_partitions(fact.sparkSession), KEY
    )
    members = materialize(_with_normalized_attributes(repartitioned)).frame
    descriptions = _rank_descriptions(members, brand_sheet)
    members = lookup(
        members, descriptions.select("id", *_NORMALIZED_COLUMNS), _NORMALIZED_COLUMNS
    )

    category_usage = lookup(
        usage.where(col("categoria").isNotNull()),
        members.select(KEY, "id"),
        [KEY],
        "inner",
    )
    matches = materialize(_match_descriptions(descriptions, category_usage))
    clusters = relabel(
        descriptions.frame.withColumn("tree", col("id")),
        "tree",
        connected_components(matches.frame),
    )
    masters = lookup(
        clusters,
        clusters.groupBy("tree").agg(min_by(KEY, "id").alias("master_key")),
        ["tree"],
    )
    resolved = lookup(
        masters.select("id", "master_key"),
        matches.select("match_reason", id="a"),
        ["id"],
    )

    is_master = col(KEY) == col("master_key")
    reason = when(is_master, "master").otherwise(
        coalesce("match_reason", lit("formatting"))
    )
    mapped = lookup(members, resolved, ["id"]).select(
        KEY, *VEHICLE_FIELDS, "fact_rows", "master_key", reason.alias("match_reason")
    )
    attributes = {f"master_{name}": name for name in VEHICLE_FIELDS}
    return lookup(mapped, vehicles.select(master_key=KEY, **attributes), ["master_key"])


def store_vehicle_master(
    vehicles: Measured, fact: DataFrame, brand_sheet: DataFrame, warehouse: str
) -> DataFrame:
    """Write the member-to-master mapping, the master dimension and the facts remapped to master keys. Return the mapping."""
    mapping = replace_table(
        resolve_vehicles(vehicles, fact, brand_sheet),
        table_location(warehouse, MAP_TABLE),
    )
    remapped_fact = lookup(fact, mapping.select(KEY, "master_key"), [KEY]).withColumn(
        KEY, col("master_key")
    )
    outputs = {
        MASTER_TABLE: mapping.frame.where(col(KEY) == col("master_key")).select(
            KEY, *VEHICLE_FIELDS
        ),
        REPOINTED_FACT_TABLE: remapped_fact.drop("master_key"),
    }
    map_concurrently(
        fact.sparkSession,
        lambda name: replace_table(outputs[name], table_location(warehouse, name)),
        outputs,
    )
    return mapping.frame
