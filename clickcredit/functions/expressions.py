"""Per-hit parsers as Spark SQL expression text.

Every rule that reads a hit (engine, keyword, purchase flag, price, ...) is
written here once, as SQL text over a column expression. The DataFrame
operators wrap the text in ``F.expr`` and the session SQL functions embed the
same text in ``CREATE TEMPORARY FUNCTION``, so both paths evaluate identical,
JVM-side, code-generated expressions: no Python runs per hit.

The rules keep the report's historical behaviour on purpose, because changing
any of them changes the numbers:

* the referrer *body* is the text between its first ``://`` and the second (or
  the end); the whole body, path included, is split on dots to find engines;
* the first dot-separated piece equal to a catalogue engine (ignoring case)
  names the engine, always reported with a ``.com`` suffix;
* query parameters are the body's text between its first and second ``?``,
  split on ``&``; every engine piece is tried in order, each against every
  parameter in order, by a case-sensitive prefix test; the on-site ``k=``
  parameter is the last fallback, engine or not;
* keywords are lower-cased with ``+`` turned into spaces, never
  percent-decoded or trimmed, and an empty value gives ``''``;
* a purchase is an event list holding exactly the code ``1``;
* only the first product's price counts (the product list is split on ``;``
  only), it is not multiplied by a quantity, and a blank or missing price is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcredit.functions.catalog import DEFAULT_CATALOG, DOMAIN_SUFFIX, EngineCatalog, regex_literal, sql_literal

MONEY = "DECIMAL(18,2)"


def referrer_body(ref: str) -> str:
    """Text after the referrer's first ``://`` up to its second, or NULL."""
    return (
        f"CASE WHEN instr({ref}, '://') > 0 "
        f"THEN substring_index(substr({ref}, instr({ref}, '://') + 3), '://', 1) END"
    )


def query_text(body: str) -> str:
    """The body's text between its first and second ``?``; NULL without ``?``."""
    return f"CASE WHEN instr({body}, '?') > 0 THEN substring_index(substr({body}, instr({body}, '?') + 1), '?', 1) END"


# With more names than this, the regular expression alone is the cheaper test.
MOST_SUBSTRING_TESTS = 50


def _mentions_any(text: str, names) -> str:
    # Cheap substring test that lets most hits skip the regular expressions.
    if len(names) > MOST_SUBSTRING_TESTS:
        return f"({text} IS NOT NULL)"
    if not names:
        return "false"
    return "(" + " OR ".join(f"instr({text}, {sql_literal(n)}) > 0" for n in names) + ")"


def _piece_regex(names) -> str:
    # One of the names as a whole dot-separated piece: not preceded and not
    # followed by anything but a dot (or the edge of the text).
    # A name that holds a dot is never one piece.
    return "(?<![^.])(" + "|".join(regex_literal(n) for n in names if "." not in n) + ")(?![^.])"


def engine_token(body_lc: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """The first body piece naming a catalogue engine; '' or NULL when none."""
    names = [n for n, _ in catalog.engines]
    return (
        f"CASE WHEN {_mentions_any(body_lc, names)} "
        f"THEN regexp_extract({body_lc}, {sql_literal(_piece_regex(names))}, 1) END"
    )


def engine_of_token(token: str) -> str:
    """Engine domain from :func:`engine_token`: the token plus ``.com``."""
    return f"concat(nullif({token}, ''), {sql_literal(DOMAIN_SUFFIX)})"


def first_param_match(query: str, prefix: str) -> str:
    """First ``&``-separated parameter of the query text that starts with
    ``prefix`` (case-sensitive); '' or NULL when there is none."""
    pattern = "(?:^|&)(" + regex_literal(prefix) + "[^&]*)"
    return (
        f"CASE WHEN instr({query}, {sql_literal(prefix)}) > 0 "
        f"THEN regexp_extract({query}, {sql_literal(pattern)}, 1) END"
    )


def group_position(body_lc: str, names) -> str:
    """1-based position of the first body piece naming one of ``names``; 0 if none."""
    return (
        f"CASE WHEN {_mentions_any(body_lc, names)} "
        f"THEN regexp_instr({body_lc}, {sql_literal(_piece_regex(names))}) ELSE 0 END"
    )


def engine_param_of(positions: list[str], params: list[str]) -> str:
    """The parameter that carries an engine's search words, from one
    (position, parameter) pair per catalogue prefix group.

    Engine pieces are tried in body order, each with its engine's prefix; the
    first piece whose prefix starts some parameter wins. Trying a prefix a
    second time cannot succeed where it failed, so the winner is the
    parameter of the group whose first piece comes earliest among the groups
    that have a matching parameter.
    """
    candidates = [
        f"CASE WHEN {pos} > 0 AND {par} IS NOT NULL THEN named_struct('pos', {pos}, 'param', {par}) END"
        for pos, par in zip(positions, params)
    ]
    return f"array_min(array({', '.join(candidates)})).param" if candidates else "CAST(NULL AS STRING)"


def _first_match(text: str, pattern: str) -> str:
    # First match of a group, NULL when none, referring to ``text`` once.
    return f"get(regexp_extract_all({text}, {sql_literal(pattern)}, 1), 0)"


def engine_param_from(body_lc: str, query: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """:func:`engine_param_of` as one expression in which every regular
    expression appears once (for the SQL functions, whose bodies are inlined)."""
    candidates = []
    for prefix, names in catalog.prefix_groups():
        pattern = "(?:^|&)(" + regex_literal(prefix) + "[^&]*)"
        candidates.append(
            f"named_struct('pos', {group_position(body_lc, names)}, "
            f"'param', CASE WHEN instr({query}, {sql_literal(prefix)}) > 0 THEN {_first_match(query, pattern)} END)"
        )
    if not candidates:
        return "CAST(NULL AS STRING)"
    found = f"filter(array({', '.join(candidates)}), c_ -> c_.pos > 0 AND c_.param IS NOT NULL)"
    return f"array_min({found}).param"


def site_param_from(query: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """First on-site search parameter (``k=``), engine or not, or NULL."""
    prefix = catalog.site_prefix
    first = _first_match(query, "(?:^|&)(" + regex_literal(prefix) + "[^&]*)")
    return f"CASE WHEN instr({query}, {sql_literal(prefix)}) > 0 THEN {first} END"


def keyword_value(param: str) -> str:
    """Search words of a ``name=value`` parameter: the text after its first
    ``=``, lower-cased, ``+`` made a space; no decoding, no trimming."""
    return f"replace(lower(regexp_replace({param}, '^[^=]*=', '')), '+', ' ')"


def site_keyword_of(engine_param: str, site_param: str) -> str:
    """On-site search words, set only when no engine parameter matched."""
    return f"CASE WHEN {engine_param} IS NULL THEN {keyword_value(site_param)} END"


def search_field_steps(ref: str, catalog: EngineCatalog = DEFAULT_CATALOG, prefix: str = "_sf_") -> list[tuple[str, str]]:
    """Intermediate columns, in order, from which the engine, keyword and
    on-site keyword are read off (see :func:`search_field_outputs`).

    Each regular expression runs once per hit; later steps refer to earlier
    columns by name, so no expression is repeated.
    """
    steps = [
        (f"{prefix}raw_body", referrer_body(ref)),
        (f"{prefix}body", f"lower({prefix}raw_body)"),
        (f"{prefix}query", query_text(f"{prefix}raw_body")),
    ]
    # Regular expressions first, each in a column of its own; reading ''
    # as "no match" happens in a later step so that no regex runs twice.
    matches = [(f"{prefix}token", engine_token(f"{prefix}body", catalog))]
    cleaned = []
    positions, params = [], []
    for i, (param_prefix, names) in enumerate(catalog.prefix_groups()):
        matches.append((f"{prefix}pos{i}", group_position(f"{prefix}body", names)))
        matches.append((f"{prefix}raw{i}", first_param_match(f"{prefix}query", param_prefix)))
        cleaned.append((f"{prefix}par{i}", f"nullif({prefix}raw{i}, '')"))
        positions.append(f"{prefix}pos{i}")
        params.append(f"{prefix}par{i}")
    matches.append((f"{prefix}site_raw", first_param_match(f"{prefix}query", catalog.site_prefix)))
    cleaned.append((f"{prefix}site_param", f"nullif({prefix}site_raw, '')"))
    steps += matches + cleaned
    steps += [
        (f"{prefix}engine_param", engine_param_of(positions, params)),
        (f"{prefix}param", f"coalesce({prefix}engine_param, {prefix}site_param)"),
    ]
    return steps


def search_field_outputs(catalog: EngineCatalog = DEFAULT_CATALOG, prefix: str = "_sf_") -> dict[str, str]:
    """Engine, keyword and on-site keyword over the columns of :func:`search_field_steps`."""
    return {
        "engine": engine_of_token(f"{prefix}token"),
        "keyword": keyword_value(f"{prefix}param"),
        "site_keyword": site_keyword_of(f"{prefix}engine_param", f"{prefix}site_param"),
    }


def keyword_from(body_lc: str, query: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """Keyword: the engine parameter's words, else the ``k=`` parameter's."""
    return keyword_value(
        f"coalesce({engine_param_from(body_lc, query, catalog)}, {site_param_from(query, catalog)})"
    )


def site_keyword_from(body_lc: str, query: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """On-site search words as one expression over the body and query text."""
    return site_keyword_of(engine_param_from(body_lc, query, catalog), site_param_from(query, catalog))


def _with_body(ref: str, body_expr) -> str:
    """Evaluate the referrer body, its lower-cased form and its query text
    once and hand them to ``body_expr(body_lc, query)``. A one-element
    ``transform`` acts as a local binding; without it the inlined text of a
    SQL function body repeats the body many times and grows past what
    whole-stage code generation compiles."""
    inner = body_expr("b_.lc", "b_.q")
    return (
        f"transform(array({referrer_body(ref)}), raw_ -> "
        f"transform(array(named_struct('lc', lower(raw_), 'q', {query_text('raw_')})), b_ -> {inner})[0])[0]"
    )


def search_engine(ref: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """Engine domain of a referrer (``google.com``, ...), else NULL."""
    names = [n for n, _ in catalog.engines]
    body_lc = f"lower({referrer_body(ref)})"
    first = _first_match(body_lc, _piece_regex(names))
    return f"CASE WHEN {_mentions_any(body_lc, names)} THEN concat({first}, {sql_literal(DOMAIN_SUFFIX)}) END"


def search_keyword(ref: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """Keyword of a referrer: the engine's own parameter, else ``k=``, else NULL."""
    return _with_body(ref, lambda body_lc, query: keyword_from(body_lc, query, catalog))


def site_keyword(ref: str, catalog: EngineCatalog = DEFAULT_CATALOG) -> str:
    """On-site search words of a referrer, set only when no engine parameter matched."""
    return _with_body(ref, lambda body_lc, query: site_keyword_from(body_lc, query, catalog))


def referrer_params(ref: str) -> str:
    """Query parameters in order (the query text split on ``&``), or NULL."""
    return f"split({query_text(referrer_body(ref))}, '&')"


def search_phrase(keyword: str) -> str:
    """A keyword folded to its phrase: percent-decoded as UTF-8 (kept as is
    when the escapes are malformed), lower-cased, runs of whitespace made one
    space, trimmed. Different spellings of one phrase fold together."""
    decoded = f"coalesce(try_url_decode({keyword}), {keyword})"
    return f"trim(regexp_replace(lower({decoded}), '[\\\\s\\\\x{{00A0}}]+', ' '))"


def purchase_flag(events: str) -> str:
    """1 when the comma-separated event list holds exactly ``1``, else 0."""
    return f"CAST(coalesce(array_contains(split({events}, ','), '1'), false) AS INT)"


def price_field(products: str) -> str:
    """Fourth ``;``-field of the product list as written (first product only)."""
    return f"get(split({products}, ';'), 3)"


def _price_is_blank(products: str) -> str:
    field = price_field(products)
    return f"({field} IS NULL OR trim({field}) = '')"


def _price_number(products: str) -> str:
    """The price field as money; NULL unless it is a sign, digits and two decimals at most."""
    field = f"trim({price_field(products)})"
    return f"CASE WHEN {field} RLIKE '^[+-]?([0-9]+([.][0-9]{{0,2}})?|[.][0-9]{{1,2}})$' THEN try_cast({field} AS {MONEY}) END"


def product_price(products: str) -> str:
    """First product's price: 0 when missing or blank, NULL when not a number."""
    return f"CASE WHEN {_price_is_blank(products)} THEN CAST(0 AS {MONEY}) ELSE {_price_number(products)} END"


def price_is_valid(products: str) -> str:
    """False only when the price field is present, non-blank and not a number."""
    return f"({_price_is_blank(products)} OR {_price_number(products)} IS NOT NULL)"


def purchase_revenue(events: str, products: str) -> str:
    """Revenue counted on purchase hits only; a purchase whose price is not a
    number stops the run instead of being counted as 0. A non-purchase hit's
    price is never evaluated."""
    return revenue_of_flag(purchase_flag(events), products)


def revenue_of_flag(flag: str, products: str) -> str:
    """:func:`purchase_revenue` given an already computed purchase flag."""
    return (
        f"CASE WHEN {flag} = 1 THEN "
        f"CASE WHEN {price_is_valid(products)} THEN {product_price(products)} "
        f"ELSE raise_error(concat('purchase hit has a malformed price: ', "
        f"coalesce({price_field(products)}, ''))) END "
        f"ELSE CAST(0 AS {MONEY}) END"
    )


def product_fields(products: str) -> str:
    """The whole product list split on ``;``, empty fields kept."""
    return f"split({products}, ';')"


def clean_referrer(ref: str) -> str:
    """Display form of a referrer: the text between the first and second
    occurrence of any character followed by ``//`` (occurrences do not
    overlap, and the character belongs to the cut), space-trimmed; NULL when
    there is no such occurrence.

    A cut needs a character before its ``//``, so the first one is the first
    ``//`` at position 2 or later; the text after it is searched the same way
    for the second cut.
    """
    first = f"instr(substr({ref}, 2), '//')"
    rest = f"substr({ref}, {first} + 3)"
    second = f"instr(substr({rest}, 2), '//')"
    return (
        f"CASE WHEN {first} > 0 THEN trim("
        f"CASE WHEN {second} > 0 THEN substr({rest}, 1, {second} - 1) ELSE {rest} END) END"
    )


def hit_time_number(time: str) -> str:
    """Hit time as a whole number, NULL when it is not one (ISO text, NULL)."""
    return f"try_cast({time} AS BIGINT)"


def is_epoch_seconds(time: str) -> str:
    """True when the hit time is 1 to 10 ASCII digits."""
    return f"coalesce(length({time}) BETWEEN 1 AND 10 AND translate({time}, '0123456789', '') = '', false)"


def epoch_day(time: str) -> str:
    """UTC calendar day of an epoch-seconds hit time; NULL for other formats."""
    return (
        f"CASE WHEN {is_epoch_seconds(time)} "
        f"THEN date_from_unix_date(CAST(floor(CAST({time} AS BIGINT) / 86400) AS INT)) END"
    )


def hit_timestamp(time: str) -> str:
    """Hit time as a timestamp: epoch seconds, 13 digits of epoch milliseconds,
    or ISO text in UTC with a ``Z``; NULL for anything else."""
    shape = f"translate({time}, '0123456789', '0000000000')"
    return (
        f"CASE WHEN {is_epoch_seconds(time)} THEN timestamp_seconds(CAST({time} AS BIGINT)) "
        f"WHEN {shape} = '{'0' * 13}' THEN timestamp_millis(CAST({time} AS BIGINT)) "
        f"WHEN {shape} = '0000-00-00T00:00:00Z' THEN try_cast({time} AS TIMESTAMP) END"
    )


def utc_day(timestamp: str) -> str:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def col(sql: str) -> Column:
    """Wrap expression text as a DataFrame column."""
    return F.expr(sql)
