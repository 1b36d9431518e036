"""Search, lookup and pagination over published insurers, for a single request or a request log."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.money import integer_divide, wide_money_sum
from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.functions.search_terms import is_substring_search, term_to_regex
from claimbook.functions.text import fold_accents, fold_ascii_case
from claimbook.operators.claims import consolidate
from claimbook.operators.registry import INSURER_COLUMNS
from claimbook.operators.term_matching import count_matches, term_matches
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.scaling.numbering import number_rows, top_rows, top_rows_per_group
from claimbook.workspace import checkpointed

# The query service's pagination defaults, maximum page size and HTTP status codes.
FIRST_PAGE = 1
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
OK, NOT_FOUND, INVALID = 200, 404, 422

# Pages that end within this many rows use a top-k query; deeper pages use a distributed sort.
_SHALLOW_PAGINATION_ROWS = 10_000
# Logged searches count matches per bucket of this many consecutive rows of the sorted listing.
_ROWS_PER_BUCKET = 128


def search_page(
    insurers: DataFrame,
    term: str | None = None,
    page: int = FIRST_PAGE,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of search results as a single row of ``metadata`` and ``data``.

    The term is matched against the name and tax ID, case-insensitively for ASCII letters only.
    """
    if page < FIRST_PAGE or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page must be at least {FIRST_PAGE} and limit 1 to {MAX_PAGE_SIZE}"
        )
    matches = insurers
    if term:
        normalized_term = fold_ascii_case(F.lit(term))
        is_match = term_matches(
            normalized_term,
            term_to_regex(normalized_term),
            F.col("name"),
            F.col("tax_id"),
        )
        matches = _with_search_columns(insurers, fold_ascii_case).filter(is_match)
    last_position = page * limit
    if last_position <= _SHALLOW_PAGINATION_ROWS:
        numbered = top_rows(matches, _listing_order(), last_position, "position")
    else:
        numbered = number_rows(matches, _listing_order(), "position")
    page_rows = numbered.filter(
        F.col("position").between(last_position - limit + 1, last_position)
    )
    total = matches.agg(F.count("*")).scalar()
    return page_rows.agg(_collect_page("position").alias("data")).select(
        _page_metadata(total, F.lit(page), F.lit(limit)).alias("metadata"), "data"
    )


def find_by_cnpj(insurers: DataFrame, cnpj: str) -> DataFrame:
    """Return the insurer with this exact tax ID, if any, breaking ties by lowest key."""
    return insurers.filter(F.col("cnpj") == cnpj).orderBy("registro_ans").limit(1)


def answer_searches(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return results for every logged search, computing each distinct term and page only once.

    Only the insurers are sorted. A term's matches are counted per bucket (``stretch``) of the
    sorted listing, then fetched only from the buckets that overlap a requested page.
    """
    page_no = F.col("page_no")
    page_size = F.col("page_size")
    page_key = ["term", "page_no", "page_size"]
    is_valid = (page_no >= FIRST_PAGE) & page_size.between(1, MAX_PAGE_SIZE)
    searches = _filter_by_route(requests, "search").select(
        "request_id",
        fold_ascii_case(F.coalesce("busca", F.lit(""))).alias("term"),
        F.coalesce(page_no, F.lit(FIRST_PAGE)).alias("page_no"),
        F.coalesce(page_size, F.lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
    )
    pages = checkpointed(searches.filter(is_valid).select(*page_key).distinct())

    ranked = number_rows(
        _with_search_columns(insurers, fold_ascii_case), _listing_order(), "position"
    )
    ranked = ranked.withColumn(
        "stretch", integer_divide(F.col("position"), _ROWS_PER_BUCKET)
    )
    term_window = Window.partitionBy("term")
    counts = checkpointed(
        count_matches(pages, ranked, by=["stretch"]).withColumns(
            {
                "before": F.sum("matches").over(term_window.orderBy("stretch"))
                - F.col("matches"),
                "total": F.sum("matches").over(term_window),
            }
        )
    )
    totals = counts.filter(F.col("before") == 0).select("term", "total")
    offset = (page_no.cast("bigint") - 1) * page_size
    last_index = F.least(offset + page_size, F.col("total")) - 1
    requested_rows = pages.join(totals, "term").withColumn(
        "nth",
        F.explode_outer(F.when(offset <= last_index, F.sequence(offset, last_index))),
    )
    page_results = (
        requested_rows.join(
            _number_matches(requested_rows, counts, ranked), ["term", "nth"], "left"
        )
        .groupBy(*page_key, "total")
        .agg(_collect_page("position").alias("insurers"))
    )
    return lookup_join(searches.distinct(), page_results, page_key, "left").select(
        "request_id",
        F.when(is_valid, OK).otherwise(INVALID).alias("status"),
        page_no,
        page_size,
        F.when(is_valid, F.zeroifnull("total")).alias("total"),
        F.when(is_valid, F.coalesce("insurers", F.array())).alias("insurers"),
    )


def _number_matches(
    requested_rows: DataFrame, counts: DataFrame, ranked: DataFrame
) -> DataFrame:
    """Return matches in buckets near the requested rows, indexed from 0 per term as ``nth``."""
    term = F.col("term")
    bucket_offset = F.col("before")
    band_bounds = (
        integer_divide(index, MAX_PAGE_SIZE)
        for index in (bucket_offset, bucket_offset + F.col("matches") - 1)
    )
    requested_bands = requested_rows.select(
        term, integer_divide(F.col("nth"), MAX_PAGE_SIZE).alias("band")
    ).distinct()
    buckets = (
        counts.withColumn("band", F.explode(F.sequence(*band_bounds)))
        .join(requested_bands, ["term", "band"], "left_semi")
        .select(term, "stretch", bucket_offset)
        .distinct()
        .withColumn("regex", F.when(~is_substring_search(term), term_to_regex(term)))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(term, "stretch").orderBy("position")
    )
    return (
        buckets.join(ranked, "stretch")
        .filter(term_matches(term, F.col("regex"), F.col("name"), F.col("tax_id")))
        .select(
            term,
            (bucket_offset + rank_in_bucket - 1).alias("nth"),
            "position",
            *INSURER_COLUMNS,
        )
    )


def build_search_responses(results: DataFrame) -> DataFrame:
    """Format search results to match the service's JSON response schema."""
    metadata = _page_metadata(F.col("total"), F.col("page_no"), F.col("page_size"))
    return results.select(
        "request_id",
        "status",
        metadata.alias("metadata"),
        F.col("insurers").alias("data"),
    )


def compare_accent_insensitive_matches(
    requests: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Count each term's matches under the current rules and when ignoring accents and case."""
    raw_term = F.col("busca")
    terms = checkpointed(
        _filter_by_route(requests, "search")
        .filter(raw_term != "")
        .groupBy(raw_term)
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    comparison = terms
    for count_col, normalize in (
        ("matches", fold_ascii_case),
        ("folded_matches", fold_accents),
    ):
        # An accent-only term normalizes to an empty string, but must still require non-null text.
        term = F.coalesce(F.nullif(normalize(raw_term), F.lit("")), F.lit("%"))
        searchable = checkpointed(_with_search_columns(insurers, normalize))
        counts = count_matches(terms.select(term.alias("term")), searchable).toDF(
            "term", count_col
        )
        comparison = lookup_join(
            comparison.withColumn("term", term), counts, ["term"], "left"
        )
    return comparison.select(raw_term, "requests", "matches", "folded_matches").fillna(
        0
    )


def answer_lookups(requests: DataFrame, insurers: DataFrame) -> DataFrame:
    """Resolve every logged lookup by exact tax ID, breaking ties by lowest insurer key."""
    lookups = (
        _filter_by_route(requests, "lookup").select("request_id", "cnpj").distinct()
    )
    insurer_by_cnpj = insurers.groupBy("cnpj").agg(
        F.min(F.struct("registro_ans", "razao_social", "uf")).alias("holder")
    )
    status = F.when(F.col("holder").isNull(), NOT_FOUND).otherwise(OK)
    return lookup_join(lookups, insurer_by_cnpj, ["cnpj"], "left").select(
        "request_id", "cnpj", status.alias("status"), "holder.*"
    )


def get_lookup_expenses(
    requests: DataFrame, insurers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return quarterly expenses for each requested tax ID, summed across its registrations."""
    requested_cnpjs = _filter_by_route(requests, "lookup").select("cnpj").distinct()
    insurer_keys = insurers.select(F.col("registro_ans").alias("reg_ans"), "cnpj")
    registrations = Lookup(
        lookup_join(insurer_keys, requested_cnpjs, ["cnpj"]), ["reg_ans"]
    )
    return (
        registrations.join(consolidate(registrations.narrow(ledger)))
        .groupBy("cnpj", *PERIOD_COLUMNS)
        .agg(
            wide_money_sum("valor_despesas").alias("valor_despesas"),
            F.count("*").alias("registrations"),
        )
    )


def paginate_directory(
    insurers: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Assign each insurer a page and slot in the full listing, and add pagination metadata."""
    numbered = number_rows(insurers, _listing_order(), "position")
    offset = F.col("position") - 1
    page_no = F.col("page_no")
    total = F.col("total")
    return numbered.select(
        *INSURER_COLUMNS,
        (integer_divide(offset, page_size) + 1).alias("page_no"),
        (offset % page_size + 1).cast("int").alias("slot"),
        numbered.agg(F.count("*")).scalar().alias("total"),
    ).withColumns(
        {
            "page_count": integer_divide(total + (page_size - 1), page_size),
            "has_previous": page_no > FIRST_PAGE,
            "has_next": page_no * page_size < total,
        }
    )


def get_first_pages(insurers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``first_page`` of an unfiltered search for each ``by`` group."""
    first_page_rows = top_rows_per_group(
        insurers, by, _listing_order(), DEFAULT_PAGE_SIZE
    )
    return first_page_rows.groupBy(*by).agg(_collect_page("place").alias("first_page"))


def build_directory_responses(
    pages: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Build one row per directory page, matching the service's JSON response schema."""
    metadata = _page_metadata(F.col("total"), F.col("page_no"), F.lit(page_size))
    documents = pages.groupBy("page_no", "total").agg(
        _collect_page("slot").alias("data")
    )
    return documents.select(metadata.alias("metadata"), "data")


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(F.col("route") == route)


def _with_search_columns(
    insurers: DataFrame, normalize: Callable[[Column], Column]
) -> DataFrame:
    return insurers.withColumns(
        {"name": normalize(F.col("razao_social")), "tax_id": normalize(F.col("cnpj"))}
    )


def _listing_order() -> list[Column | str]:
    return [F.asc_nulls_last("razao_social"), "registro_ans"]


def _collect_page(position_col: str) -> Column:
    """Aggregate a page's insurers into an array ordered by ``position_col``."""
    entry = F.struct(position_col, F.struct(*INSURER_COLUMNS).alias("insurer"))
    return F.sort_array(F.collect_list(F.when(F.col(position_col).isNotNull(), entry)))[
        "insurer"
    ]


def _page_metadata(total: Column, page: Column, limit: Column) -> Column:
    return F.struct(total.alias("total"), page.alias("page"), limit.alias("limit"))
