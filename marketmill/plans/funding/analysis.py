"""Reports on typed funding rounds and company profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    isnotnull,
    isnull,
    lag,
    lit,
    negative,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    struct,
    when,
)

from marketmill.functions.moments import sharpe, summarize
from marketmill.functions.numbers import relative_change, round_score
from marketmill.functions.text import ascii_lower, full_match_or_null
from marketmill.operators.graph import connected_components
from marketmill.operators.joins import salted_join
from marketmill.operators.ordering import highest_first, order_rows
from marketmill.operators.quantiles import exact_medians
from marketmill.plans.funding import documents
from marketmill.plans.funding.crawl import (
    FETCH_ORDER,
    is_document,
    filter_successful_fetches,
)
from marketmill.runtime import materialize, spread

TOTAL_TYPE = "decimal(28,2)"
IDENTITY_COLUMNS = ("json_url", "homepage_url", "company_name", "city")
TRACKED_COLUMNS = (
    "company_name",
    "city",
    "number_of_employees",
    "total_money_raised",
    "n_rounds",
)

# Format of a stated total such as $5.25M.
CURRENCY_SIGNS = {"$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY"}
MAGNITUDES = {"k": 1_000, "M": 1_000_000, "B": 1_000_000_000}
STATED_NUMBER_PATTERN = r"[0-9]{1,12}(?:\.[0-9]{1,2})?"


def aggregate_by_location_and_year(rounds: DataFrame) -> DataFrame:
    """Aggregate funding per currency and year at the state, country and global levels.

    Returns round and company counts, the total amount and the exact median amount.
    """
    country = col("country_code")
    state = col("state_code")
    geo_level = col("geo_level")
    group_key = struct(
        "geo_level",
        "currency_code",
        "funded_year",
        when(geo_level != "all", country).alias("country_code"),
        when(geo_level == "state", state).alias("state_code"),
    )
    # Use a single struct as the join key so that null fields compare as equal.
    keyed_rounds = (
        materialize(rounds.dropna(subset=["currency_code", "funded_year"]))
        .withColumn("geo_level", explode(lit(["state", "country", "all"])))
        .select(group_key.alias("group"), "json_url", "amount")
    )
    totals = keyed_rounds.groupBy("group").agg(
        count("*").alias("n_rounds"),
        count_distinct("json_url").alias("n_companies"),
        F.sum("amount").alias("total_amount"),
    )
    medians = exact_medians(keyed_rounds, "group", "amount").toDF(
        "group", "median_amount"
    )
    return totals.join(medians, "group", "left").select("group.*", "*").drop("group")


def get_top_funded_companies(rounds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies by total funding for each country and currency."""
    valid_rounds = rounds.dropna(subset=["country_code", "currency_code", "amount"])
    totals = valid_rounds.groupBy(
        "country_code", "currency_code", "json_url", "company_name"
    ).agg(count("*").alias("n_rounds"), F.sum("amount").alias("total_amount"))
    # Spark also applies the row_number limit before the shuffle, so large countries cause no skew.
    rank_window = Window.partitionBy("country_code", "currency_code").orderBy(
        desc("total_amount"), "json_url"
    )
    ranked = totals.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_n).select(
        *totals.columns[:2], "place", *totals.columns[2:]
    )


def rank_by_funding_growth(rounds: DataFrame) -> DataFrame:
    """Rank (company, currency) pairs by the Sharpe ratio of their round-over-round growth."""
    group_keys = ["json_url", "currency_code"]
    dated_rounds = rounds.dropna(subset=["amount", "currency_code", "funded_on"])
    # A company's rounds come from one document, which bounds the window partition size.
    date_window = Window.partitionBy(*group_keys).orderBy("funded_on", "round_no")
    amount = col("amount").cast("double")
    lagged = dated_rounds.withColumn("base", lag(amount).over(date_window)).filter(
        col("base") > 0
    )
    scores = (
        lagged.groupBy(*group_keys)
        .agg(*summarize(relative_change(amount, col("base"))))
        .filter(col("n_values") >= 2)
        .select(
            *group_keys,
            col("n_values").alias("n_growth"),
            round_score("mean").alias("avg_growth"),
            round_score(sharpe()).alias("score"),
        )
    )
    ranked = order_rows(
        materialize(scores), [*highest_first("score"), *group_keys]
    ).with_position("idx")
    return ranked.rows().select("idx", *scores.columns)


def check_stated_totals(parsed: DataFrame) -> DataFrame:
    """Reconcile each company's stated total with the sum of its rounds in that currency.

    The tolerance is 1%. Rounds are still nested in the company's row, so no join is needed.
    """
    signs = "".join(CURRENCY_SIGNS)
    suffixes = "".join(MAGNITUDES)
    text = full_match_or_null(
        col("total_money_raised"), f"[{signs}]{STATED_NUMBER_PATTERN}[{suffixes}]?"
    )
    currency = coalesce(
        *(when(text.startswith(s), c) for s, c in CURRENCY_SIGNS.items())
    )
    magnitude = coalesce(
        *(when(text.endswith(s), m) for s, m in MAGNITUDES.items()), lit(1)
    )
    number = regexp_extract(text, STATED_NUMBER_PATTERN, 0).cast("decimal(14,2)")
    stated_totals = parsed.filter(isnull("fault")).select(
        "json_url",
        currency.alias("currency_code"),
        (number * magnitude).cast(TOTAL_TYPE).alias("stated_total"),
        "rounds",
    )

    def add_round_amount(acc, funding_round):
        currency_matches = documents.normalize_currency_code(
            funding_round["raised_currency_code"]
        ) == col("currency_code")
        amount = when(
            currency_matches, documents.parse_amount(funding_round["raised_amount"])
        )
        return coalesce((acc + amount).cast(TOTAL_TYPE), acc)

    rounds_total = aggregate("rounds", lit(0).cast(TOTAL_TYPE), add_round_amount)
    difference = col("stated_total") - col("rounds_total")
    verdict = (
        when(isnull("stated_total"), "unreadable")
        .when(100 * F.abs(difference) <= col("stated_total"), "match")
        .when(difference > 0, "stated_higher")
        .otherwise("stated_lower")
    )
    totals = stated_totals.withColumn(
        "rounds_total", when(isnotnull("stated_total"), rounds_total)
    )
    return totals.withColumn("verdict", verdict).drop("rounds")


def build_profile_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company profile from all valid fetches of its document."""
    document_fetches = filter_successful_fetches(
        fetches.filter(is_document(col("url")))
    )
    snapshots = documents.extract_profiles(spread(document_fetches)).select(
        col("url").alias("json_url"),
        *FETCH_ORDER,
        struct(*TRACKED_COLUMNS).alias("profile"),
    )
    ordered = order_rows(
        materialize(snapshots), [*FETCH_ORDER, "profile"], within=["json_url"]
    )
    numbered = (
        ordered.with_previous("before", "profile")
        .with_position("start", total="n")
        .rows()
    )
    changes = numbered.filter(~col("before.profile").eqNullSafe(col("profile"))).drop(
        "before"
    )

    # Emulate lead(): in reverse order, the previous row is the next change, which ends this version.
    reverse_order = [negative("start").alias("age"), "start", "fetched_at"]
    versions = order_rows(materialize(changes), reverse_order, within=["json_url"])
    versions = versions.with_previous("next", "start", "fetched_at")
    return (
        versions.with_position("from_last", total="n_versions")
        .rows()
        .select(
            "json_url",
            (col("n_versions") - col("from_last") + 1).cast("int").alias("version_no"),
            col("fetched_at").alias("valid_from"),
            col("next.fetched_at").alias("valid_to"),
            (coalesce("next.start", col("n") + 1) - col("start")).alias("n_fetches"),
            "profile.*",
        )
    )


def find_duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Map each duplicate ``json_url`` to ``group_url``, the smallest URL of the same company.

    Profiles are duplicates if they share a homepage, or a name and city, directly or transitively.
    Profiles sharing a match key are linked to the smallest URL rather than pairwise, so a widely
    shared parked homepage adds only one edge per profile. ``profiles`` should be materialized.
    """
    homepage = regexp_replace(
        ascii_lower("homepage_url"), r"\A(?:https?://)?(?:www\.)?", ""
    )
    homepage_key = array(rtrim(homepage, lit("/")))
    name_city_key = array(ascii_lower("company_name"), ascii_lower("city"))
    match_keys = F.filter(
        array(homepage_key, name_city_key),
        lambda key: forall(key, lambda part: part != ""),
    )
    profile_keys = profiles.select(
        col("json_url").alias("source"), explode(match_keys).alias("trait")
    )
    key_stats = profile_keys.groupBy("trait").agg(
        F.min("source").alias("target"), count("*").alias("n")
    )
    edges = salted_join(profile_keys, key_stats.filter(col("n") > 1), "trait").select(
        "source", "target"
    )
    return connected_components(edges).toDF("json_url", "group_url")


def assign_duplicate_groups(profiles: DataFrame) -> DataFrame:
    """Return the ``group_url`` and ``group_size`` of each profile's duplicate group."""
    companies = materialize(profiles.select(*IDENTITY_COLUMNS))
    duplicates = find_duplicate_profiles(companies)
    group_sizes = duplicates.groupBy("group_url").agg(
        (count("*") + 1).alias("group_size")
    )
    canonical = companies.join(duplicates, "json_url", "left_anti")
    canonical = canonical.select("json_url", col("json_url").alias("group_url"))
    members = salted_join(duplicates, group_sizes, "group_url").unionByName(
        canonical.join(group_sizes, "group_url", "left").fillna(1)
    )
    return members.select("json_url", "group_url", "group_size")


def compute_deduplicated_totals(parsed: DataFrame) -> DataFrame:
    """Sum funding per currency and year, deduplicating rounds across a company's profiles.

    Rounds match on amount, currency, year and date. Matching rounds within one profile are treated
    as distinct, so a company's count is the maximum reported by any one of its profiles.
    """
    valid = materialize(parsed.filter(isnull("fault")).drop("html", "lost_rounds"))
    group_keys = ["currency_code", "funded_year"]
    dedup_keys = [*group_keys, "amount", "funded_on"]
    grouped_rounds = (
        documents.extract_typed_rounds(valid)
        .dropna(subset=group_keys)
        .groupBy("json_url", *dedup_keys)
    )
    round_counts = (
        grouped_rounds.count()
        .join(find_duplicate_profiles(valid), "json_url", "left")
        .groupBy(coalesce("group_url", "json_url").alias("company"), *dedup_keys)
        .agg(
            F.max("count").alias("n"),
            (F.sum("count") - F.max("count")).alias("n_repeats"),
        )
    )
    return round_counts.groupBy(*group_keys).agg(
        count_distinct("company").alias("n_companies"),
        F.sum("n").alias("n_rounds"),
        F.sum(col("n") * col("amount")).cast(TOTAL_TYPE).alias("total_amount"),
        F.sum("n_repeats").alias("n_repeated_rounds"),
        F.sum(col("n_repeats") * col("amount"))
        .cast(TOTAL_TYPE)
        .alias("repeated_amount"),
    )
