"""DuckDB SQL that states what the main queries return, as an independent check.

Each constant is a complete query over the warehouse tables registered as
views under their own names (``drug_price_feed``, ``price_history``, ...).
Decimal results are computed in scaled integers and rounded half away from
zero with ``sign(n) * ((2*|n| + d) // (2*d))``, because DuckDB's decimal
division returns a double. The Spark jobs and these statements share no
code, so a test that compares them catches a misreading in either.
"""

from __future__ import annotations

import re

from rxmart.functions.columns import MONTH_NAMES


def _num(x: str) -> str:
    """Plain decimal text as DECIMAL(18,4), else null."""
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DECIMAL(18,4)) END")


def _scaled(x: str) -> str:
    """A DECIMAL(18,4) as an integer count of 1/10000."""
    return f"CAST(({x}) * 10000 AS HUGEINT)"


def _div_round(n: str, d: str) -> str:
    """round(n / d) half away from zero, for integers; null when d is 0 or null."""
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def _dec4(q: str, limit: int = 99999999999999) -> str:
    """An integer count of 1/10000 as DECIMAL(18,4); null beyond ``limit`` units."""
    return f"(CASE WHEN abs({q}) <= {limit}9999 THEN CAST(CAST({q} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END)"


def _ratio4(q: str) -> str:
    """An integer count of 1/10000 as DECIMAL(10,4); null from 1,000,000 on."""
    return f"(CASE WHEN abs({q}) <= 9999999999 THEN CAST(CAST({q} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) END)"


def _dec2(q: str) -> str:
    return f"(CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)))"


def _month_number(name: str) -> str:
    arms = " ".join(f"WHEN starts_with('{full}', {name}) THEN {i}" for i, full in enumerate(MONTH_NAMES, start=1))
    return f"(CASE {arms} END)"


def _period(label: str) -> str:
    low = f"replace(lower(trim({label})), 'feburary', 'february')"
    name = f"regexp_extract({low}, '^([a-z]+)[.-]([0-9]{{4}})$', 1)"
    year = f"TRY_CAST(regexp_extract({low}, '^([a-z]+)[.-]([0-9]{{4}})$', 2) AS INTEGER)"
    return (f"(CASE WHEN length({name}) >= 3 AND {year} >= 1 "
            f"THEN make_date({year}, {_month_number(name)}, 1) END)")


def _effect_date(x: str) -> str:
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$'"
    y = f"regexp_extract({x}, {pat}, 3)"
    yi = f"TRY_CAST({y} AS INTEGER)"
    year = f"(CASE WHEN length({y}) = 4 THEN {yi} WHEN {yi} >= 70 THEN {yi} + 1900 ELSE {yi} + 2000 END)"
    iso = (f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || regexp_extract({x}, {pat}, 1) || '-' || "
           f"regexp_extract({x}, {pat}, 2)")
    full = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})'"
    return f"(CASE WHEN regexp_full_match({x}, {full}) THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END)"


def _qlabel(d: str) -> str:
    return f"('Q' || CAST(quarter({d}) AS VARCHAR) || lpad(CAST(year({d}) AS VARCHAR), 4, '0'))"


def _qidx(d: str) -> str:
    return f"CAST(year({d}) * 4 + quarter({d}) - 1 AS INTEGER)"


def _qlabel_idx(q: str) -> str:
    return (f"(CASE WHEN regexp_full_match({q}, 'Q[1-4][0-9]{{4}}') THEN "
            f"CAST(CAST(substr({q}, 3, 4) AS INTEGER) * 4 + CAST(substr({q}, 2, 1) AS INTEGER) - 1 AS INTEGER) END)")


def _na_text(q_cents: str) -> str:
    """An integer count of cents as 2-dp text, or NA."""
    return f"coalesce(CAST({_dec2(q_cents)} AS VARCHAR), 'NA')"


_VALID = ("HCPCS_Code IS NOT NULL AND month_year IS NOT NULL AND month_year <> 'month_year' "
          "AND contains(month_year, '.') AND strlen(month_year) >= 8")

def _staged_cte(row_filter: str = "") -> str:
    """Typed valid feed rows, optionally of a subset of the feed; every later statement starts from it."""
    return _STAGED_TEMPLATE.replace("{row_filter}", f" AND ({row_filter})" if row_filter else "")


_STAGED_TEMPLATE = f"""
WITH typed0 AS (
  SELECT
    substr(HCPCS_Code, 1, 100) AS HCPCS_Code,
    substr(LABELER_NAME, 1, 255) AS Manufacturer,
    LABELER_NAME,
    substr(NDC2, 1, 50) AS NDC2,
    substr(Drug_Name, 1, 500) AS Drug_Name,
    substr(J_Code_Desc, 1, 500) AS J_Code_Desc,
    substr(HCPCS_Code_Dosage, 1, 100) AS HCPCS_Code_Dosage,
    {_num('BILLUNITSPKG')} AS BILLUNITSPKG,
    {_num('Payment_Limit')} AS Payment_Limit,
    {_num('ASP_Override')} AS ASP_Override,
    {_num('ASP')} AS feed_ASP,
    {_num('APC_Payment_Limit')} AS APC_Payment_Limit,
    {_num('Current_WAC_Package_Price')} AS Current_WAC_Package_Price,
    {_num('Current_AWP_Package_Price')} AS Current_AWP_Package_Price,
    {_num('Current_WAC_Unit_Price')} AS Current_WAC_Unit_Price,
    {_num('Current_AWP_Unit_Price')} AS Current_AWP_Unit_Price,
    {_effect_date('Current_WAC_Effect_Date')} AS Current_WAC_Effect_Date,
    {_effect_date('Current_AWP_Effect_Date')} AS Current_AWP_Effect_Date,
    month_year, month_name, year_name,
    {_period('month_year')} AS period_date,
    Short_Description, product, route_of_administration, brand_generic, product_category,
    HCPCS_Deactivation, updatedDate, source_file, loaded_at
  FROM drug_price_feed
  WHERE {_VALID}{{row_filter}}
),
typed AS (
  SELECT *,
    {_dec4(_div_round(_scaled('Current_WAC_Package_Price') + ' * 10000', _scaled('BILLUNITSPKG')))} AS WAC_per_unit,
    {_dec4(_div_round(_scaled('Current_AWP_Package_Price') + ' * 10000', _scaled('BILLUNITSPKG')))} AS AWP_per_unit,
    CASE WHEN ASP_Override IS NOT NULL AND ASP_Override <> 0 THEN ASP_Override
         WHEN Payment_Limit IS NOT NULL AND Payment_Limit <> 0
           THEN {_dec4(_div_round(_scaled('Payment_Limit') + ' * 100', '106'))} END AS ASP,
    CASE WHEN ASP_Override IS NOT NULL AND ASP_Override <> 0 THEN ASP_Override ELSE feed_ASP END AS listed_ASP,
    {_qlabel('period_date')} AS Quarter,
    {_qidx('period_date')} AS quarter_idx
  FROM typed0
),
staged AS (
  SELECT HCPCS_Code, Manufacturer, NDC2, Drug_Name, J_Code_Desc, HCPCS_Code_Dosage, BILLUNITSPKG,
         Payment_Limit, ASP_Override, Current_WAC_Package_Price, Current_AWP_Package_Price,
         Current_WAC_Effect_Date, Current_AWP_Effect_Date, month_year, month_name, year_name,
         WAC_per_unit, AWP_per_unit, ASP, period_date, Quarter, quarter_idx
  FROM typed
)"""

STAGED_CTE = _staged_cte()

STAGE_FEED = STAGED_CTE + "\nSELECT * FROM staged"

PARSE_PERIOD = f"""
SELECT month_year, {_period('month_year')} AS period_date
FROM (SELECT DISTINCT month_year FROM drug_price_feed WHERE month_year IS NOT NULL)"""

PARSE_EFFECT_DATE = f"""
SELECT date_text, {_effect_date('date_text')} AS effect_date
FROM (SELECT Current_WAC_Effect_Date AS date_text FROM drug_price_feed
      UNION SELECT Current_AWP_Effect_Date FROM drug_price_feed)
WHERE date_text IS NOT NULL"""

QUARTER_KEYS = STAGED_CTE + f"""
SELECT period_date, {_qlabel('period_date')} AS quarter,
       make_date(year(period_date), (quarter(period_date) - 1) * 3 + 1, 1) AS quarter_start,
       {_qidx('period_date')} AS quarter_idx
FROM (SELECT DISTINCT period_date FROM staged WHERE period_date IS NOT NULL)"""


def _median_select(values: str, scale_d: int) -> str:
    """Exact median of a sorted list of DECIMAL(18,4) as a rounded integer count.

    ``scale_d`` is 2 for a count of 1/10000 and 200 for a count of cents.
    """
    n = f"len({values})"
    a = f"{values}[({n} + 1) // 2]"
    b = f"{values}[({n} + 2) // 2]"
    return f"(CASE WHEN {n} > 0 THEN {_div_round(_scaled(a) + ' + ' + _scaled(b), str(scale_d))} END)"


MONTHLY_MEDIANS = STAGED_CTE + f"""
, g AS (
  SELECT HCPCS_Code, month_year,
         list_sort(list(WAC_per_unit) FILTER (WHERE WAC_per_unit IS NOT NULL)) AS w,
         list_sort(list(AWP_per_unit) FILTER (WHERE AWP_per_unit IS NOT NULL)) AS a
  FROM staged GROUP BY HCPCS_Code, month_year
)
SELECT HCPCS_Code, month_year,
       {_dec4(_median_select('w', 2))} AS median_wac,
       {_dec4(_median_select('a', 2))} AS median_awp,
       CAST(coalesce(len(w), 0) AS BIGINT) AS n_wac, CAST(coalesce(len(a), 0) AS BIGINT) AS n_awp
FROM g"""

_FIRST_CTE = """
, firsts AS (
  SELECT s.* FROM staged s
  JOIN (SELECT HCPCS_Code, quarter_idx, min(period_date) AS f FROM staged WHERE period_date IS NOT NULL
        GROUP BY HCPCS_Code, quarter_idx) m
    ON s.HCPCS_Code = m.HCPCS_Code AND s.period_date = m.f
)"""

FIRST_MONTH_ROWS = STAGED_CTE + _FIRST_CTE + """
SELECT HCPCS_Code, Quarter, period_date, Manufacturer, NDC2, ASP, WAC_per_unit, AWP_per_unit FROM firsts"""

QUARTERLY_MEDIANS = STAGED_CTE + _FIRST_CTE + f"""
, g AS (
  SELECT HCPCS_Code, Quarter,
         list_sort(list(WAC_per_unit) FILTER (WHERE WAC_per_unit IS NOT NULL)) AS w,
         list_sort(list(AWP_per_unit) FILTER (WHERE AWP_per_unit IS NOT NULL)) AS a
  FROM firsts GROUP BY HCPCS_Code, Quarter
)
SELECT HCPCS_Code, Quarter, {_dec4(_median_select('w', 2))} AS median_wac,
       {_dec4(_median_select('a', 2))} AS median_awp
FROM g"""

_LABEL = "(Drug_Name || ' (' || HCPCS_Code || ')')"

QUARTERLY_ASP = STAGED_CTE + _FIRST_CTE + f"""
SELECT HCPCS_Code, Quarter, Manufacturer, {_LABEL} AS hcpcs_drug,
       {_dec2(_div_round('sum(' + _scaled('ASP') + ')', '100 * count(ASP)'))} AS asp,
       count(*) AS n
FROM firsts GROUP BY HCPCS_Code, Quarter, Manufacturer, {_LABEL}"""

_HISTORY_BODY = _FIRST_CTE + f"""
, groups AS (
  SELECT HCPCS_Code, Quarter, Manufacturer, {_LABEL} AS hcpcs_drug,
         sum({_scaled('ASP')}) AS s, count(ASP) AS c
  FROM firsts GROUP BY HCPCS_Code, Quarter, Manufacturer, {_LABEL}
),
winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY HCPCS_Code, Quarter
                                 ORDER BY Manufacturer DESC NULLS LAST, hcpcs_drug DESC NULLS LAST) AS rn
    FROM groups) WHERE rn = 1
),
med AS (
  SELECT HCPCS_Code, Quarter,
         list_sort(list(WAC_per_unit) FILTER (WHERE WAC_per_unit IS NOT NULL)) AS w,
         list_sort(list(AWP_per_unit) FILTER (WHERE AWP_per_unit IS NOT NULL)) AS a
  FROM firsts GROUP BY HCPCS_Code, Quarter
),
history AS (
  SELECT w.HCPCS_Code, w.Quarter, w.Manufacturer, w.hcpcs_drug,
         {_na_text(_div_round('w.s', '100 * w.c'))} AS ASP,
         {_na_text(_median_select('m.w', 200))} AS Median_WAC,
         {_na_text(_median_select('m.a', 200))} AS Median_AWP
  FROM winner w JOIN med m ON w.HCPCS_Code = m.HCPCS_Code AND w.Quarter = m.Quarter
)"""

QUARTERLY_HISTORY = STAGED_CTE + _HISTORY_BODY + """
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP,
       TIMESTAMP '2026-01-01 00:00:00' AS Updated_date
FROM history"""

# Snapshot rows of the latest staged quarter's first month.
_PREFERENCE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "Manufacturer", "Drug_Name", "NDC2", "HCPCS_Code_Dosage", "J_Code_Desc", "BILLUNITSPKG",
    "Payment_Limit", "ASP_Override", "Current_WAC_Package_Price", "Current_AWP_Package_Price",
    "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "month_year", "month_name", "year_name",
    "Short_Description", "feed_ASP", "APC_Payment_Limit", "Current_WAC_Unit_Price", "Current_AWP_Unit_Price", "product",
    "route_of_administration", "brand_generic", "product_category", "HCPCS_Deactivation", "updatedDate"))

_LATEST_QUARTER = "SELECT max(quarter_idx) AS tq FROM staged WHERE period_date IS NOT NULL"
_QUARTER_FIRST_MONTH = ("t.period_date = make_date(CAST(target.tq // 4 AS INTEGER), "
                        "CAST((target.tq % 4) * 3 + 1 AS INTEGER), 1)")


def _snapshot_body(target: str = _LATEST_QUARTER, rows_filter: str = _QUARTER_FIRST_MONTH,
                   history: str = "history") -> str:
    """Snapshot CTEs over the target rows; ``target`` yields ``tq``, the target quarter key,
    and the previous ASP is read from the history CTE named ``history``."""
    return f"""
, target AS (
  {target}
),
trows AS (
  SELECT t.* FROM typed t, target
  WHERE {rows_filter}
),""" + _SNAPSHOT_REST.replace("\n  FROM history\n", f"\n  FROM {history}\n")


_SNAPSHOT_REST = f"""
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY HCPCS_Code, month_year ORDER BY {_PREFERENCE_ORDER}) AS rn
    FROM trows) WHERE rn = 1
),
smed AS (
  SELECT HCPCS_Code, month_year,
         list_sort(list(WAC_per_unit) FILTER (WHERE WAC_per_unit IS NOT NULL)) AS w,
         list_sort(list(AWP_per_unit) FILTER (WHERE AWP_per_unit IS NOT NULL)) AS a
  FROM trows GROUP BY HCPCS_Code, month_year
),
hnum AS (
  SELECT HCPCS_Code, {_qlabel_idx('Quarter')} AS qi,
         CASE WHEN regexp_full_match(ASP, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(ASP AS DECIMAL(18,2)) END AS asp
  FROM history
),
prev AS (
  SELECT HCPCS_Code, arg_max(asp, qi) AS prev_asp FROM hnum, target
  WHERE asp IS NOT NULL AND qi IS NOT NULL AND qi < target.tq GROUP BY HCPCS_Code
),
snap AS (
  SELECT b.*, p.prev_asp,
         {_scaled('b.ASP')} AS cur_i, {_scaled('p.prev_asp')} AS prev_i,
         m.w, m.a,
         CASE WHEN len(m.w) > 0 THEN {_scaled('m.w[(len(m.w) + 1) // 2]')} + {_scaled('m.w[(len(m.w) + 2) // 2]')} END AS w2,
         CASE WHEN len(m.a) > 0 THEN {_scaled('m.a[(len(m.a) + 1) // 2]')} + {_scaled('m.a[(len(m.a) + 2) // 2]')} END AS a2
  FROM best b LEFT JOIN smed m ON b.HCPCS_Code = m.HCPCS_Code AND b.month_year = m.month_year
  LEFT JOIN prev p ON b.HCPCS_Code = p.HCPCS_Code
)"""

_SNAPSHOT_BODY = _snapshot_body()

PRICING_SNAPSHOT = STAGED_CTE + _HISTORY_BODY + _SNAPSHOT_BODY + f"""
SELECT HCPCS_Code, Manufacturer, Drug_Name, {_LABEL} AS hcpcs_drug, BILLUNITSPKG, HCPCS_Code_Dosage,
       Payment_Limit, Current_WAC_Effect_Date, Current_AWP_Effect_Date, J_Code_Desc, month_name, year_name,
       month_year, ASP_Override, ASP AS ASP_current_quarter, CAST(prev_asp AS DECIMAL(18,4)) AS ASP_prev_quarter,
       {_ratio4(_div_round('(cur_i - prev_i) * 1000000', 'prev_i'))} AS ASP_Quarterly_Change_Pct,
       {_dec4(_div_round('w2', '2'))} AS Median_WAC,
       {_dec4(_div_round('a2', '2'))} AS Median_AWP,
       {_ratio4(_div_round('cur_i * 20000', 'w2'))} AS ASP_by_WAC_ratio,
       {_ratio4(_div_round('cur_i * 20000', 'a2'))} AS ASP_by_AWP_ratio,
       TIMESTAMP '2026-01-01 00:00:00' AS Updated_date
FROM snap"""

_LEGACY_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "LABELER_NAME", "Drug_Name", "NDC2", "HCPCS_Code_Dosage", "J_Code_Desc", "Short_Description",
    "BILLUNITSPKG", "Payment_Limit", "ASP_Override", "feed_ASP", "APC_Payment_Limit",
    "Current_WAC_Package_Price", "Current_AWP_Package_Price", "Current_WAC_Unit_Price",
    "Current_AWP_Unit_Price", "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "month_year",
    "month_name", "year_name", "product", "route_of_administration", "brand_generic", "product_category",
    "HCPCS_Deactivation", "updatedDate", "source_file", "loaded_at"))

# The consolidated table keeps whole texts; only the staged table has widths.
_WHOLE_TEXT_CTE = re.sub(r"substr\((\w+), 1, [0-9]+\) AS", r"\1 AS", STAGED_CTE)

CONSOLIDATED_DRUGS = _WHOLE_TEXT_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Code
                               ORDER BY period_date DESC NULLS LAST, {_LEGACY_ORDER}) AS rn
  FROM typed
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
nxt AS (SELECT HCPCS_Code, listed_ASP AS prev_listed FROM ranked WHERE rn = 2),
j AS (
  SELECT c.*, n.prev_listed, {_scaled('c.listed_ASP')} AS cur_i, {_scaled('n.prev_listed')} AS prev_i,
         {_scaled('c.Current_WAC_Unit_Price')} AS wac_i, {_scaled('c.Current_AWP_Unit_Price')} AS awp_i
  FROM cur c LEFT JOIN nxt n ON c.HCPCS_Code = n.HCPCS_Code
)
SELECT HCPCS_Code, Drug_Name AS Brand_name, HCPCS_Code || ' - ' || Drug_Name AS Concat,
       LABELER_NAME AS Manufacturer, Short_Description, J_Code_Desc,
       prev_listed AS ASP_per_Unit_Previous_Quarter, listed_ASP AS ASP_per_Unit_Current_Quarter,
       Payment_Limit AS Medicare_Payment_Limit,
       CAST(CAST({_div_round('(cur_i - prev_i) * 100000000', 'prev_i')} AS DECIMAL(38,0)) * 0.00000001
            AS DECIMAL(18,8)) AS ASP_Quarterly_Change_Pct,
       Current_WAC_Unit_Price AS Median_WAC_per_HCPCS_Unit, Current_AWP_Unit_Price AS Median_AWP_per_HCPCS_Unit,
       greatest(coalesce(Current_WAC_Effect_Date, DATE '1900-01-01'),
                coalesce(Current_AWP_Effect_Date, DATE '1900-01-01')) AS WAC_AWP_Last_Change,
       {_ratio4(_div_round('cur_i * 10000', 'wac_i'))} AS ASP_WAC_Ratio,
       {_ratio4(_div_round('cur_i * 10000', 'awp_i'))} AS ASP_AWP_Ratio,
       month_year, month_name, year_name, period_date, product, route_of_administration, brand_generic,
       product_category, HCPCS_Deactivation, TIMESTAMP '2026-01-01 00:00:00' AS data_refresh_timestamp
FROM j"""


def _series_sql(price: str, name: str) -> str:
    return STAGED_CTE + f"""
SELECT HCPCS_Code, {_dec2(_div_round(_scaled(price), '100'))} AS {name}, Quarter AS quarter, period_date AS Date
FROM typed WHERE {price} IS NOT NULL"""


ASP_SERIES = _series_sql("listed_ASP", "asp")
WAC_SERIES = _series_sql("Current_WAC_Unit_Price", "Median_WAC")
AWP_SERIES = _series_sql("Current_AWP_Unit_Price", "Median_AWP")

_UNIFIED_CTE = STAGED_CTE + f"""
, tagged AS (
  SELECT HCPCS_Code, Quarter AS quarter, period_date AS date, 'asp' AS s,
         {_div_round(_scaled('listed_ASP'), '100')} AS c FROM typed WHERE listed_ASP IS NOT NULL
  UNION ALL
  SELECT HCPCS_Code, Quarter, period_date, 'wac', {_div_round(_scaled('Current_WAC_Unit_Price'), '100')}
  FROM typed WHERE Current_WAC_Unit_Price IS NOT NULL
  UNION ALL
  SELECT HCPCS_Code, Quarter, period_date, 'awp', {_div_round(_scaled('Current_AWP_Unit_Price'), '100')}
  FROM typed WHERE Current_AWP_Unit_Price IS NOT NULL
),
g AS (
  SELECT HCPCS_Code, quarter, date,
         {_div_round("sum(c) FILTER (WHERE s = 'asp')", "count(c) FILTER (WHERE s = 'asp')")} AS asp_c,
         {_div_round("sum(c) FILTER (WHERE s = 'wac')", "count(c) FILTER (WHERE s = 'wac')")} AS wac_c,
         {_div_round("sum(c) FILTER (WHERE s = 'awp')", "count(c) FILTER (WHERE s = 'awp')")} AS awp_c
  FROM tagged GROUP BY HCPCS_Code, quarter, date
),
unified AS (
  SELECT HCPCS_Code, quarter, date, {_dec2('asp_c')} AS asp, {_dec2('wac_c')} AS wac, {_dec2('awp_c')} AS awp,
         {_ratio4(_div_round('asp_c * 10000', 'wac_c'))} AS asp_wac_ratio,
         {_ratio4(_div_round('asp_c * 10000', 'awp_c'))} AS asp_awp_ratio,
         CAST(asp_c IS NOT NULL AS TINYINT) AS has_asp, CAST(wac_c IS NOT NULL AS TINYINT) AS has_wac,
         CAST(awp_c IS NOT NULL AS TINYINT) AS has_awp
  FROM g
)"""

UNIFIED_SERIES = _UNIFIED_CTE + "\nSELECT * FROM unified"

COMPLETE_RECORDS = _UNIFIED_CTE + """
SELECT HCPCS_Code, quarter, date, asp, wac, awp FROM unified WHERE has_asp = 1 AND has_wac = 1 AND has_awp = 1"""

FEED_EXTENT = STAGED_CTE + """
SELECT min(period_date) AS earliest_period, max(period_date) AS latest_period,
       count(DISTINCT quarter_idx) AS quarters, count(*) AS valid_rows,
       count(*) FILTER (WHERE period_date IS NULL) AS unparsed_rows
FROM staged"""

QUARTER_CALENDAR = STAGED_CTE + f"""
SELECT make_date(year(period_date), (quarter(period_date) - 1) * 3 + 1, 1) AS quarter_start,
       {_qlabel('period_date')} AS quarter, count(*) AS rows
FROM staged WHERE period_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1"""

VALID_FEED_ROWS = f"""
SELECT HCPCS_Code, LABELER_NAME, NDC2, month_year, Payment_Limit, Current_WAC_Package_Price, source_file, loaded_at
FROM drug_price_feed WHERE {_VALID}"""

MONTH_SEPARATOR_COUNTS = """
SELECT '.' AS separator, count(*) FILTER (WHERE contains(month_year, '.')) AS rows FROM drug_price_feed
UNION ALL
SELECT '-', count(*) FILTER (WHERE contains(month_year, '-')) FROM drug_price_feed"""

DUPLICATE_KEY_COUNTS = """
SELECT 'feed' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT HCPCS_Code, NDC2, month_year FROM drug_price_feed
        WHERE HCPCS_Code IS NOT NULL AND NDC2 IS NOT NULL AND month_year IS NOT NULL)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT HCPCS_Code, NDC2, month_year FROM drug_price_feed
        WHERE HCPCS_Code IS NOT NULL AND NDC2 IS NOT NULL AND month_year IS NOT NULL)) AS duplicates
FROM drug_price_feed
UNION ALL
SELECT 'history', count(*), count(DISTINCT (HCPCS_Code, Quarter)), count(*) - count(DISTINCT (HCPCS_Code, Quarter))
FROM price_history
UNION ALL
SELECT 'snapshot', count(*), count(DISTINCT (HCPCS_Code, month_year)),
       count(*) - count(DISTINCT (HCPCS_Code, month_year))
FROM price_snapshot"""

SHARED_CODES = """
SELECT DISTINCT HCPCS_Code FROM price_snapshot WHERE HCPCS_Code IN (SELECT HCPCS_Code FROM price_history)"""

ORPHAN_CODES = """
SELECT 'snapshot_only' AS side, count(DISTINCT HCPCS_Code) AS codes FROM price_snapshot
WHERE HCPCS_Code NOT IN (SELECT HCPCS_Code FROM price_history)
UNION ALL
SELECT 'history_only', count(DISTINCT HCPCS_Code) FROM price_history
WHERE HCPCS_Code NOT IN (SELECT HCPCS_Code FROM price_snapshot)"""

GRAIN_COMPARISON = f"""
SELECT s.*, h.*, CASE WHEN h.history_rows > 0
       THEN {_dec2(_div_round('CAST(s.snapshot_rows AS HUGEINT) * 100', 'h.history_rows'))} END AS row_ratio
FROM (SELECT count(*) AS snapshot_rows, count(DISTINCT HCPCS_Code) AS snapshot_codes,
             count(DISTINCT month_year) AS snapshot_periods FROM price_snapshot) s,
     (SELECT count(*) AS history_rows, count(DISTINCT HCPCS_Code) AS history_codes,
             count(DISTINCT Quarter) AS history_periods FROM price_history) h"""

TABLE_ROW_COUNTS = """
SELECT 'drug_price_feed' AS table_name, count(*) AS row_count FROM drug_price_feed
UNION ALL SELECT 'drug_class', count(*) FROM drug_class
UNION ALL SELECT 'price_history', count(*) FROM price_history
UNION ALL SELECT 'price_snapshot', count(*) FROM price_snapshot
UNION ALL SELECT 'refresh_log', count(*) FROM refresh_log"""

HISTORY_MEASURES = f"""
SELECT HCPCS_Code, Quarter, {_qlabel_idx('Quarter')} AS quarter_idx,
       CASE WHEN regexp_full_match(ASP, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(ASP AS DECIMAL(18,2)) END AS asp,
       CASE WHEN regexp_full_match(Median_WAC, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(Median_WAC AS DECIMAL(18,2)) END AS median_wac,
       CASE WHEN regexp_full_match(Median_AWP, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(Median_AWP AS DECIMAL(18,2)) END AS median_awp
FROM price_history"""

PREVIOUS_QUARTER_ASP = f"""
WITH h AS ({HISTORY_MEASURES})
SELECT a.HCPCS_Code, a.Quarter, b.Quarter AS prev_quarter, b.asp AS prev_asp
FROM h a LEFT JOIN LATERAL (
  SELECT Quarter, asp FROM h b WHERE b.HCPCS_Code = a.HCPCS_Code AND b.asp IS NOT NULL
    AND b.quarter_idx < a.quarter_idx ORDER BY b.quarter_idx DESC LIMIT 1) b ON true"""

LOAD_DRUG_CLASS = """
SELECT HCPCS_Code, General_Drug_Class, Specialized_Drug_Class FROM (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Code ORDER BY General_Drug_Class DESC NULLS LAST,
                                                           Specialized_Drug_Class DESC NULLS LAST) AS rn
  FROM drug_class WHERE HCPCS_Code IS NOT NULL) WHERE rn = 1"""

RUN_STATUS = """
SELECT run_id, arg_max(status, id) AS status, arg_max(message, id) AS message,
       min(started_at) AS first_started, max(completed_at) AS last_completed,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(*) FILTER (WHERE status = 'COMPLETED_QUARTER') AS quarters_done
FROM refresh_log GROUP BY run_id"""

OPEN_RUNS = """
SELECT run_id, min(started_at) FILTER (WHERE status = 'STARTED') AS started_at,
       arg_max(status, id) AS last_status, count(*) AS events
FROM refresh_log GROUP BY run_id
HAVING count(*) FILTER (WHERE status = 'STARTED') > 0
   AND count(*) FILTER (WHERE status IN ('COMPLETED', 'FAILED', 'SUCCESS')) = 0"""

REFRESH_PROGRESS = """
SELECT (SELECT count(*) FROM refresh_log WHERE status = 'COMPLETED_QUARTER') AS completed_quarters,
       (SELECT run_id FROM refresh_log WHERE status = 'COMPLETED'
        ORDER BY completed_at DESC NULLS LAST, id DESC LIMIT 1) AS last_completed_run,
       (SELECT completed_at FROM refresh_log WHERE status = 'COMPLETED'
        ORDER BY completed_at DESC NULLS LAST, id DESC LIMIT 1) AS last_completed_at"""

EVOLVE_LOG_TABLE = """
SELECT id, run_id, refresh_type, status, message, started_at, completed_at FROM refresh_log"""

UNIT_PRICES = STAGED_CTE + """
SELECT HCPCS_Code, NDC2, month_year, WAC_per_unit, AWP_per_unit FROM staged"""

DERIVED_ASP = STAGED_CTE + """
SELECT HCPCS_Code, NDC2, month_year, ASP FROM staged"""

LISTED_ASP = STAGED_CTE + """
SELECT HCPCS_Code, NDC2, month_year, listed_ASP AS listed_asp FROM typed"""

DRUG_LABEL = f"""
SELECT DISTINCT HCPCS_Code, Drug_Name, Drug_Name || ' (' || HCPCS_Code || ')' AS label_live,
       HCPCS_Code || ' - ' || Drug_Name AS label_legacy
FROM drug_price_feed WHERE {_VALID}"""

LAST_PRICE_CHANGE = STAGED_CTE + """
SELECT HCPCS_Code, NDC2, month_year,
       greatest(coalesce(Current_WAC_Effect_Date, DATE '1900-01-01'),
                coalesce(Current_AWP_Effect_Date, DATE '1900-01-01')) AS last_change
FROM staged"""

MONTHS_BY_QUARTER = f"""
SELECT {_qlabel('p')} AS quarter, count(*) AS rows, count(DISTINCT HCPCS_Code) AS codes,
       string_agg(DISTINCT month_year, ',' ORDER BY month_year) AS months
FROM (SELECT *, {_period('month_year')} AS p FROM price_snapshot)
GROUP BY 1"""

DISTINCT_PRICE_ROWS = STAGED_CTE + """
SELECT DISTINCT HCPCS_Code, Manufacturer, Drug_Name, HCPCS_Code_Dosage, BILLUNITSPKG, Payment_Limit, ASP_Override,
       ASP, Current_WAC_Effect_Date, Current_AWP_Effect_Date, J_Code_Desc, month_name, year_name, month_year,
       period_date, Quarter
FROM staged"""

PERIOD_SPINE = STAGED_CTE + """
SELECT DISTINCT HCPCS_Code, period_date AS Date, Quarter AS quarter FROM typed
WHERE listed_ASP IS NOT NULL OR Current_WAC_Unit_Price IS NOT NULL OR Current_AWP_Unit_Price IS NOT NULL"""

MONTH_FORMAT_PROFILE = """
SELECT month_year, CAST(octet_length(encode(month_year)) AS INTEGER) AS label_bytes, count(*) AS rows
FROM drug_price_feed GROUP BY month_year
ORDER BY rows DESC, month_year ASC NULLS FIRST LIMIT 20"""

QUARTER_PROFILE = STAGED_CTE + """
SELECT Quarter AS quarter, quarter_idx, count(*) AS rows, count(DISTINCT HCPCS_Code) AS codes,
       count(DISTINCT month_year) AS month_labels, min(period_date) AS first_period, max(period_date) AS last_period
FROM staged WHERE period_date IS NOT NULL GROUP BY Quarter, quarter_idx"""

MONTH_DISTRIBUTION = """
SELECT month_year, count(*) AS rows, count(DISTINCT HCPCS_Code) AS codes FROM price_snapshot GROUP BY month_year"""

LATEST_FEED_MONTH = STAGED_CTE + """
, dated AS (SELECT * FROM staged WHERE period_date IS NOT NULL)
SELECT (SELECT max(period_date) FROM dated) AS latest_period,
       (SELECT count(DISTINCT HCPCS_Code) FROM dated WHERE period_date = (SELECT max(period_date) FROM dated))
         AS codes_latest,
       (SELECT count(DISTINCT HCPCS_Code) FROM dated) AS codes_all"""

TABLE_SUMMARY = f"""
, s AS (SELECT *, {_period('month_year')} AS p FROM price_snapshot)
SELECT count(*) AS rows, count(DISTINCT HCPCS_Code) AS codes, count(DISTINCT month_year) AS months,
       count(DISTINCT {_qidx('p')}) AS quarters, min(p) AS earliest_period, max(p) AS latest_period,
       {_qlabel('max(p)')} AS latest_quarter
FROM s""".replace(", s AS", "WITH s AS", 1)

EMPTY_PRICE_ROWS = _UNIFIED_CTE + """
SELECT DISTINCT HCPCS_Code, date FROM unified WHERE asp IS NULL AND wac IS NULL AND awp IS NULL"""

MISSING_RATIO_ROWS = _UNIFIED_CTE + """
SELECT HCPCS_Code, date, quarter, asp, wac, awp, asp_wac_ratio, asp_awp_ratio FROM unified
WHERE (asp IS NOT NULL AND wac IS NOT NULL AND wac <> 0 AND asp_wac_ratio IS NULL)
   OR (asp IS NOT NULL AND awp IS NOT NULL AND awp <> 0 AND asp_awp_ratio IS NULL)"""

_TEXT_CENTS = "CASE WHEN regexp_full_match(ASP, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(ASP AS DECIMAL(18,2)) END"

HISTORY_CHANGES = STAGED_CTE + _HISTORY_BODY + f"""
, h AS (SELECT HCPCS_Code, Quarter, {_qlabel_idx('Quarter')} AS quarter_idx, {_TEXT_CENTS} AS asp FROM history),
pairs AS (
  SELECT a.HCPCS_Code, a.Quarter, a.asp, b.Quarter AS prev_quarter, b.asp AS prev_asp
  FROM h a LEFT JOIN LATERAL (
    SELECT Quarter, asp FROM h b WHERE b.HCPCS_Code = a.HCPCS_Code AND b.asp IS NOT NULL
      AND b.quarter_idx < a.quarter_idx ORDER BY b.quarter_idx DESC LIMIT 1) b ON true
)
SELECT HCPCS_Code, Quarter, asp, prev_quarter, prev_asp,
       {_dec4(_div_round('CAST(asp * 100 AS HUGEINT) * 1000000 - CAST(prev_asp * 100 AS HUGEINT) * 1000000',
                         'CAST(prev_asp * 100 AS HUGEINT)'))} AS change_pct
FROM pairs"""

UNCLASSIFIED_CODES = f"""
WITH snap AS ({PRICING_SNAPSHOT}),
classes AS ({LOAD_DRUG_CLASS})
SELECT HCPCS_Code, arg_min(Manufacturer, month_year) AS Manufacturer, arg_min(Drug_Name, month_year) AS Drug_Name
FROM snap WHERE HCPCS_Code NOT IN (SELECT HCPCS_Code FROM classes)
GROUP BY HCPCS_Code"""

REJECTED_FEED_ROWS = f"""
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN HCPCS_Code IS NULL THEN 'null_code'
              WHEN month_year IS NULL THEN 'null_month'
              WHEN month_year = 'month_year' THEN 'header'
              WHEN NOT contains(month_year, '.') THEN 'no_dot'
              WHEN strlen(month_year) < 8 THEN 'too_short'
              WHEN {_period('month_year')} IS NULL THEN 'unparsed_month' END AS reason
  FROM drug_price_feed)
WHERE reason IS NOT NULL GROUP BY reason"""

_SNAPSHOT_SCALED = f"""
WITH s AS (
  SELECT *, {_scaled('ASP_current_quarter')} AS cur_i, {_scaled('ASP_prev_quarter')} AS prev_i,
         {_scaled('Median_WAC')} AS wac_i, {_scaled('Median_AWP')} AS awp_i
  FROM price_snapshot
)"""

SNAPSHOT_CHANGE_CHECK = _SNAPSHOT_SCALED + f"""
SELECT HCPCS_Code, month_year, ASP_Quarterly_Change_Pct, recomputed_pct, change_fraction FROM (
  SELECT *, {_dec4(_div_round('(cur_i - prev_i) * 1000000', 'prev_i'))} AS recomputed_pct,
         CASE WHEN prev_i <> 0 THEN CAST(CAST({_div_round('(cur_i - prev_i) * 100000000', 'prev_i')} AS DECIMAL(38,0))
                                         * 0.00000001 AS DECIMAL(18,8)) END AS change_fraction
  FROM s)
WHERE recomputed_pct IS DISTINCT FROM ASP_Quarterly_Change_Pct"""

SNAPSHOT_RATIO_CHECK = _SNAPSHOT_SCALED + f"""
SELECT HCPCS_Code, month_year, ASP_by_WAC_ratio, ASP_by_AWP_ratio, asp_wac, asp_awp, wac_awp FROM (
  SELECT *, {_ratio4(_div_round('cur_i * 10000', 'wac_i'))} AS asp_wac,
         {_ratio4(_div_round('cur_i * 10000', 'awp_i'))} AS asp_awp,
         {_ratio4(_div_round('wac_i * 10000', 'awp_i'))} AS wac_awp
  FROM s)
WHERE asp_wac IS DISTINCT FROM ASP_by_WAC_ratio OR asp_awp IS DISTINCT FROM ASP_by_AWP_ratio"""

QUARTER_COVERAGE_GAPS = f"""
WITH hq AS (
  SELECT Quarter, {_qlabel_idx('Quarter')} AS qi, count(DISTINCT HCPCS_Code) AS history_codes
  FROM price_history WHERE Quarter IS NOT NULL GROUP BY Quarter
),
sp AS (SELECT DISTINCT HCPCS_Code, {_qlabel(_period('month_year'))} AS Quarter FROM price_snapshot),
sq AS (
  SELECT sp.Quarter, count(DISTINCT sp.HCPCS_Code) AS snapshot_codes FROM sp
  WHERE EXISTS (SELECT 1 FROM price_history h WHERE h.HCPCS_Code = sp.HCPCS_Code AND h.Quarter = sp.Quarter)
  GROUP BY sp.Quarter
)
SELECT hq.Quarter, hq.history_codes, coalesce(sq.snapshot_codes, 0) AS snapshot_codes
FROM hq LEFT JOIN sq ON hq.Quarter = sq.Quarter
WHERE hq.history_codes <> coalesce(sq.snapshot_codes, 0)
ORDER BY hq.qi NULLS LAST, hq.Quarter LIMIT 20"""

RETENTION_PREVIEW = f"""
WITH s AS (SELECT {_qidx(_period('month_year'))} AS qi, {_period('month_year')} AS p FROM price_snapshot),
latest AS (SELECT max(qi) AS lq, max(p) AS lp FROM s)
SELECT {_qlabel('latest.lp')} AS latest_quarter,
       count(*) FILTER (WHERE s.qi IS NULL OR s.qi = latest.lq) AS rows_kept,
       count(*) FILTER (WHERE s.qi IS NOT NULL AND s.qi <> latest.lq) AS rows_to_drop,
       count(DISTINCT s.qi) FILTER (WHERE s.qi <> latest.lq) AS quarters_to_drop
FROM s, latest GROUP BY latest.lp"""

TOP_ASP_CHANGES = f"""
WITH c AS ({CONSOLIDATED_DRUGS})
SELECT Brand_name, avg(CAST(ASP_Quarterly_Change_Pct AS DOUBLE)) AS avg_change FROM c GROUP BY Brand_name
ORDER BY avg_change DESC NULLS LAST, Brand_name ASC NULLS FIRST LIMIT 20"""

BRAND_PRICE_RATIOS = f"""
WITH c AS ({CONSOLIDATED_DRUGS})
SELECT Brand_name, avg(CAST(ASP_WAC_Ratio AS DOUBLE)) AS avg_asp_wac, avg(CAST(ASP_AWP_Ratio AS DOUBLE)) AS avg_asp_awp
FROM c GROUP BY Brand_name
ORDER BY avg_asp_wac DESC NULLS LAST, avg_asp_awp DESC NULLS LAST, Brand_name ASC NULLS FIRST LIMIT 20"""


def _trend_sql(series: str, value: str, out: str) -> str:
    """Mean series price per (code, date) over the year before 2025-01-01."""
    return f"""
WITH s AS ({series})
SELECT HCPCS_Code, Date, avg(CAST({value} AS DOUBLE)) AS {out} FROM s
WHERE Date >= DATE '2024-01-01' AND Date < DATE '2025-01-01' GROUP BY HCPCS_Code, Date"""


ASP_TREND = _trend_sql(ASP_SERIES, "asp", "avg_asp")
WAC_TREND = _trend_sql(WAC_SERIES, "Median_WAC", "avg_wac")
AWP_TREND = _trend_sql(AWP_SERIES, "Median_AWP", "avg_awp")

QUARTERLY_TREND = _UNIFIED_CTE + """
SELECT quarter, min(date) AS first_date, avg(CAST(asp AS DOUBLE)) AS avg_asp, avg(CAST(wac AS DOUBLE)) AS avg_wac
FROM unified WHERE HCPCS_Code = (SELECT min(HCPCS_Code) FROM unified) GROUP BY quarter"""


def _whole_units(start: str, end: str, unit_us: int) -> str:
    """Whole units from ``start`` to ``end``, truncated toward zero."""
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST(sign({d}) * (abs({d}) // {unit_us}) AS BIGINT)"


TABLE_FRESHNESS = f"""
WITH t AS (
  SELECT 'feed' AS table_name, count(*) AS rows, max(loaded_at) AS latest FROM drug_price_feed
  UNION ALL SELECT 'history', count(*), max(Updated_date) FROM price_history
  UNION ALL SELECT 'snapshot', count(*), max(Updated_date) FROM price_snapshot
  UNION ALL SELECT 'log', count(*), max(started_at) FROM refresh_log
)
SELECT table_name, rows, latest, {_whole_units('latest', "TIMESTAMP '2026-01-01 00:00:00'", 60000000)} AS minutes_since
FROM t"""

RECENT_LOG_ENTRIES = """
SELECT id, run_id, refresh_type, status, message, started_at, completed_at FROM refresh_log
ORDER BY started_at DESC NULLS LAST, id DESC LIMIT 10"""

RUNS_ON_DAY = f"""
WITH runs AS (
  SELECT run_id, arg_max(refresh_type, id) AS refresh_type, arg_max(status, id) AS status,
         min(started_at) AS started, max(completed_at) AS finished,
         max(rows_consolidated) AS rows_consolidated, max(rows_asp) AS rows_asp,
         max(rows_wac) AS rows_wac, max(rows_awp) AS rows_awp
  FROM refresh_log GROUP BY run_id
)
SELECT run_id, refresh_type, status, started, finished, {_whole_units('started', 'finished', 1000000)} AS duration_seconds,
       rows_consolidated, rows_asp, rows_wac, rows_awp
FROM runs WHERE CAST(started AS DATE) = (SELECT CAST(max(started_at) AS DATE) FROM refresh_log)"""

CODE_RECONCILIATION = f"""
SELECT 'feed' AS source, count(DISTINCT HCPCS_Code) AS codes FROM drug_price_feed WHERE {_VALID}
UNION ALL
SELECT 'consolidated', count(*) FROM ({CONSOLIDATED_DRUGS})"""

_STAGED_PREFERENCE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "Manufacturer", "Drug_Name", "NDC2", "HCPCS_Code", "J_Code_Desc", "HCPCS_Code_Dosage", "BILLUNITSPKG",
    "Payment_Limit", "ASP_Override", "Current_WAC_Package_Price", "Current_AWP_Package_Price",
    "Current_WAC_Effect_Date", "Current_AWP_Effect_Date", "month_year", "month_name", "year_name",
    "WAC_per_unit", "AWP_per_unit", "ASP", "period_date", "Quarter", "quarter_idx"))

RECENCY_RANK = STAGED_CTE + f"""
SELECT HCPCS_Code, period_date, Manufacturer, NDC2,
       row_number() OVER (PARTITION BY HCPCS_Code ORDER BY period_date DESC NULLS LAST,
                          {_STAGED_PREFERENCE_ORDER}) AS period_rank,
       dense_rank() OVER (PARTITION BY HCPCS_Code ORDER BY period_date DESC NULLS LAST) AS period_dense
FROM staged"""

# Positions of the non-null unit WAC prices per (code, month label). Which of
# several equal prices gets which position is not fixed, so this states the
# (group, price, position, size) multiset and leaves the package id out.
RANK_UNIT_PRICE_POSITIONS = STAGED_CTE + """
SELECT HCPCS_Code, month_year, WAC_per_unit,
       row_number() OVER (PARTITION BY HCPCS_Code, month_year ORDER BY WAC_per_unit) AS rn,
       count(*) OVER (PARTITION BY HCPCS_Code, month_year) AS n
FROM staged WHERE WAC_per_unit IS NOT NULL"""

READ_FEED = """
SELECT HCPCS_Code, HCPCS_Code_Dosage, LABELER_NAME, NDC2, Drug_Name, J_Code_Desc, Short_Description, BILLUNITSPKG,
       Payment_Limit, ASP_Override, ASP, APC_Payment_Limit, Current_WAC_Package_Price, Current_AWP_Package_Price,
       Current_WAC_Unit_Price, Current_AWP_Unit_Price, Current_WAC_Effect_Date, Current_AWP_Effect_Date, month_year,
       month_name, year_name, product, route_of_administration, brand_generic, product_category, HCPCS_Deactivation,
       updatedDate, source_file, loaded_at
FROM drug_price_feed"""

ONE_ROW_PER_KEY = STAGED_CTE + f"""
SELECT HCPCS_Code, month_year, Manufacturer, Drug_Name, NDC2, ASP, Payment_Limit FROM (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Code, month_year ORDER BY {_STAGED_PREFERENCE_ORDER}) AS rn
  FROM staged) WHERE rn = 1"""

DRUG_HISTORY = _UNIFIED_CTE + """
SELECT HCPCS_Code, quarter, date, asp, wac, awp, asp_wac_ratio, asp_awp_ratio FROM unified
WHERE HCPCS_Code = (SELECT min(HCPCS_Code) FROM unified)"""

# Label word search for the default term list, which is the single word 'mg'.
SEARCH_DRUGS = """
SELECT DISTINCT HCPCS_Code, hcpcs_drug FROM price_history
WHERE hcpcs_drug IS NOT NULL AND list_contains(regexp_split_to_array(lower(hcpcs_drug), '[^\\p{L}\\p{N}]+'), 'mg')"""

RELATE_BY_CODE = f"""
WITH s AS ({ASP_SERIES}),
c AS ({CONSOLIDATED_DRUGS}),
k AS ({LOAD_DRUG_CLASS})
SELECT s.HCPCS_Code, s.Date, s.asp, c.Brand_name, c.Manufacturer, c.product_category,
       k.General_Drug_Class, k.Specialized_Drug_Class
FROM s JOIN c ON s.HCPCS_Code = c.HCPCS_Code LEFT JOIN k ON s.HCPCS_Code = k.HCPCS_Code"""

_SNAPSHOT_PRICES = f"""
       ASP AS ASP_current_quarter, CAST(prev_asp AS DECIMAL(18,4)) AS ASP_prev_quarter,
       {_ratio4(_div_round('(cur_i - prev_i) * 1000000', 'prev_i'))} AS ASP_Quarterly_Change_Pct,
       {_dec4(_div_round('w2', '2'))} AS Median_WAC,
       {_dec4(_div_round('a2', '2'))} AS Median_AWP,
       {_ratio4(_div_round('cur_i * 20000', 'w2'))} AS ASP_by_WAC_ratio,
       {_ratio4(_div_round('cur_i * 20000', 'a2'))} AS ASP_by_AWP_ratio"""

PRICING_SNAPSHOT_ALL_MONTHS = STAGED_CTE + _HISTORY_BODY + _snapshot_body(rows_filter="t.quarter_idx = target.tq") + f"""
SELECT HCPCS_Code, month_year, Manufacturer, {_SNAPSHOT_PRICES}
FROM snap"""

# The latest staged month as the target; its quarter bounds the previous ASP.
MONTH_SNAPSHOT = STAGED_CTE + _HISTORY_BODY + _snapshot_body(
    target=("SELECT max(period_date) AS tp, " + _qidx("max(period_date)") + " AS tq "
            "FROM staged WHERE period_date IS NOT NULL"),
    rows_filter="t.period_date = target.tp") + f"""
SELECT HCPCS_Code, month_year, Manufacturer, APC_Payment_Limit, Current_WAC_Package_Price, Current_AWP_Package_Price,
       {_SNAPSHOT_PRICES},
       {_ratio4(_div_round('w2 * 10000', 'a2'))} AS WAC_by_AWP_ratio
FROM snap"""

RETAIN_LATEST_QUARTER = f"""
WITH s AS (SELECT *, {_qidx(_period('month_year'))} AS qi FROM price_snapshot)
SELECT HCPCS_Code, month_year, Manufacturer, ASP_current_quarter, Updated_date FROM s
WHERE qi IS NULL OR (SELECT max(qi) FROM s) IS NULL OR qi = (SELECT max(qi) FROM s)"""

PRICING_TABLE = f"""
WITH c AS ({CONSOLIDATED_DRUGS})
SELECT DISTINCT HCPCS_Code, Brand_name, Manufacturer, ASP_per_Unit_Current_Quarter, ASP_per_Unit_Previous_Quarter,
       ASP_Quarterly_Change_Pct, product_category FROM c
ORDER BY HCPCS_Code NULLS FIRST, Brand_name NULLS FIRST, Manufacturer NULLS FIRST,
         ASP_per_Unit_Current_Quarter NULLS FIRST, ASP_per_Unit_Previous_Quarter NULLS FIRST,
         ASP_Quarterly_Change_Pct NULLS FIRST, product_category NULLS FIRST
LIMIT 100"""

UPSERT_COUNTS = STAGED_CTE + _HISTORY_BODY + """
, per_key AS (
  SELECT u.HCPCS_Code, u.Quarter, count(t.HCPCS_Code) > 0 AS present,
         coalesce(bool_or(t.HCPCS_Code IS NOT NULL AND u.Manufacturer IS NOT DISTINCT FROM t.Manufacturer
                  AND u.hcpcs_drug IS NOT DISTINCT FROM t.hcpcs_drug AND u.ASP IS NOT DISTINCT FROM t.ASP
                  AND u.Median_WAC IS NOT DISTINCT FROM t.Median_WAC
                  AND u.Median_AWP IS NOT DISTINCT FROM t.Median_AWP), false) AS same
  FROM history u LEFT JOIN price_history t ON u.HCPCS_Code = t.HCPCS_Code AND u.Quarter = t.Quarter
  GROUP BY u.HCPCS_Code, u.Quarter
)
SELECT count(*) FILTER (WHERE NOT present) AS inserted, count(*) FILTER (WHERE present AND NOT same) AS updated,
       count(*) FILTER (WHERE same) AS unchanged
FROM per_key"""

UPSERT_HISTORY = STAGED_CTE + _HISTORY_BODY + """
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP, Updated_date FROM price_history t
WHERE NOT EXISTS (SELECT 1 FROM history u WHERE u.HCPCS_Code = t.HCPCS_Code AND u.Quarter = t.Quarter)
UNION ALL
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP,
       TIMESTAMP '2026-01-01 00:00:00' AS Updated_date
FROM history"""

_SAME_HISTORY_VALUES = """u.Manufacturer IS NOT DISTINCT FROM t.Manufacturer AND u.hcpcs_drug IS NOT DISTINCT FROM t.hcpcs_drug
      AND u.ASP IS NOT DISTINCT FROM t.ASP AND u.Median_WAC IS NOT DISTINCT FROM t.Median_WAC
      AND u.Median_AWP IS NOT DISTINCT FROM t.Median_AWP"""

UPSERT_HISTORY_CHANGED_ONLY = STAGED_CTE + _HISTORY_BODY + f"""
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP, Updated_date FROM price_history t
WHERE NOT EXISTS (SELECT 1 FROM history u WHERE u.HCPCS_Code = t.HCPCS_Code AND u.Quarter = t.Quarter
                  AND NOT ({_SAME_HISTORY_VALUES}))
UNION ALL
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP,
       TIMESTAMP '2026-01-01 00:00:00' AS Updated_date
FROM history u
WHERE NOT EXISTS (SELECT 1 FROM price_history t WHERE u.HCPCS_Code = t.HCPCS_Code AND u.Quarter = t.Quarter
                  AND {_SAME_HISTORY_VALUES})"""

# Rows loaded up to the default late-row cutoff, 2024-01-01, against all rows.
_HISTORY_SELECT = """
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP FROM history"""

LATE_ROW_IMPACT = f"""
WITH e AS ({_staged_cte("loaded_at <= TIMESTAMP '2024-01-01 00:00:00'") + _HISTORY_BODY + _HISTORY_SELECT}),
f AS ({STAGED_CTE + _HISTORY_BODY + _HISTORY_SELECT})
SELECT coalesce(e.HCPCS_Code, f.HCPCS_Code) AS HCPCS_Code, coalesce(e.Quarter, f.Quarter) AS Quarter,
       e.ASP AS early_asp, f.ASP AS full_asp, e.Median_WAC AS early_median_wac, f.Median_WAC AS full_median_wac,
       e.Median_AWP AS early_median_awp, f.Median_AWP AS full_median_awp
FROM e FULL OUTER JOIN f ON e.HCPCS_Code = f.HCPCS_Code AND e.Quarter = f.Quarter
WHERE e.HCPCS_Code IS NULL OR f.HCPCS_Code IS NULL
   OR e.Manufacturer IS DISTINCT FROM f.Manufacturer OR e.hcpcs_drug IS DISTINCT FROM f.hcpcs_drug
   OR e.ASP IS DISTINCT FROM f.ASP OR e.Median_WAC IS DISTINCT FROM f.Median_WAC
   OR e.Median_AWP IS DISTINCT FROM f.Median_AWP"""

REFRESHED_SNAPSHOT = STAGED_CTE + _HISTORY_BODY + """
, merged AS (
  SELECT HCPCS_Code, Quarter, ASP FROM price_history t
  WHERE NOT EXISTS (SELECT 1 FROM history u WHERE u.HCPCS_Code = t.HCPCS_Code AND u.Quarter = t.Quarter)
  UNION ALL SELECT HCPCS_Code, Quarter, ASP FROM history
)""" + _snapshot_body(history="merged") + f"""
, new_rows AS (
  SELECT HCPCS_Code, month_year, Manufacturer, {_SNAPSHOT_PRICES}, TIMESTAMP '2026-01-01 00:00:00' AS Updated_date
  FROM snap
),
all_rows AS (
  SELECT HCPCS_Code, month_year, Manufacturer, ASP_current_quarter, ASP_prev_quarter, ASP_Quarterly_Change_Pct,
         Median_WAC, Median_AWP, ASP_by_WAC_ratio, ASP_by_AWP_ratio, Updated_date FROM price_snapshot s
  WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.HCPCS_Code = s.HCPCS_Code AND n.month_year = s.month_year)
  UNION ALL SELECT * FROM new_rows
),
tagged AS (SELECT *, {_qidx(_period('month_year'))} AS qi FROM all_rows)
SELECT HCPCS_Code, month_year, Manufacturer, ASP_current_quarter, ASP_prev_quarter, ASP_Quarterly_Change_Pct,
       Median_WAC, Median_AWP, ASP_by_WAC_ratio, ASP_by_AWP_ratio, Updated_date
FROM tagged WHERE qi IS NULL OR (SELECT max(qi) FROM tagged) IS NULL OR qi = (SELECT max(qi) FROM tagged)"""

CODE_DRILLDOWN = f"""
WITH pick AS (
  SELECT min(HCPCS_Code) AS code FROM price_snapshot
  WHERE HCPCS_Code IN (SELECT HCPCS_Code FROM price_history)
),
m AS (
  SELECT 'monthly' AS grain, HCPCS_Code, month_year AS period, CAST(ASP_current_quarter AS DECIMAL(18,4)) AS asp
  FROM price_snapshot WHERE HCPCS_Code = (SELECT code FROM pick)
  ORDER BY {_period('month_year')} DESC NULLS LAST, month_year LIMIT 10
),
q AS (
  SELECT 'quarterly' AS grain, HCPCS_Code, Quarter AS period, CAST({_TEXT_CENTS} AS DECIMAL(18,4)) AS asp
  FROM price_history WHERE HCPCS_Code = (SELECT code FROM pick)
  ORDER BY {_qlabel_idx('Quarter')} DESC NULLS LAST, Quarter LIMIT 10
)
SELECT * FROM m UNION ALL SELECT * FROM q"""

SAMPLE_ROWS = """
SELECT HCPCS_Code, month_year, Manufacturer, ASP_current_quarter, Updated_date FROM price_snapshot
ORDER BY Updated_date DESC NULLS LAST, HCPCS_Code NULLS FIRST, month_year NULLS FIRST LIMIT 10"""

# The unfiltered dashboard slice with its default cap of 5000 rows.
SLICE_PRICES = f"""
WITH u AS ({UNIFIED_SERIES}),
c AS ({CONSOLIDATED_DRUGS})
SELECT u.HCPCS_Code, u.date, u.quarter, u.asp, u.wac, u.awp, c.Manufacturer, c.product_category
FROM u LEFT JOIN c ON u.HCPCS_Code = c.HCPCS_Code
ORDER BY u.HCPCS_Code NULLS FIRST, u.date NULLS FIRST, u.quarter NULLS FIRST LIMIT 5000"""

PACKAGE_PRICE_SPANS = _WHOLE_TEXT_CTE + """
, monthly AS (
  SELECT HCPCS_Code, NDC2, period_date, arg_max(WAC_per_unit, (loaded_at, WAC_per_unit)) AS price
  FROM typed WHERE period_date IS NOT NULL AND NDC2 IS NOT NULL AND WAC_per_unit IS NOT NULL GROUP BY ALL
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Code, NDC2 ORDER BY period_date)
          - row_number() OVER (PARTITION BY HCPCS_Code, NDC2, price ORDER BY period_date) AS island FROM monthly
),
spans AS (
  SELECT HCPCS_Code, NDC2, min(period_date) AS first_month, max(period_date) AS last_month, count(*) AS months, price
  FROM islands GROUP BY HCPCS_Code, NDC2, price, island
),
linked AS (SELECT *, lag(price) OVER (PARTITION BY HCPCS_Code, NDC2 ORDER BY first_month) AS prev FROM spans)
SELECT HCPCS_Code, NDC2, first_month, last_month, months, price AS wac_per_unit, prev AS prev_wac_per_unit,
       CASE WHEN prev <> 0 THEN CAST(price - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS change_pct
FROM linked"""

RESTATEMENT_REPORT = _WHOLE_TEXT_CTE + """
, rows_ AS (
  SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(source_file, '_rev([0-9]+)[.]csv$', 1), '') AS BIGINT), 0) AS rev
  FROM typed WHERE period_date IS NOT NULL AND NDC2 IS NOT NULL
),
ends AS (SELECT HCPCS_Code, NDC2, period_date, min(rev) AS lo, max(rev) AS hi FROM rows_ GROUP BY ALL),
prices AS (
  SELECT e.period_date, lo < hi AS restated,
         avg(CAST(WAC_per_unit AS DOUBLE)) FILTER (WHERE rev = lo) AS w0, avg(CAST(WAC_per_unit AS DOUBLE)) FILTER (WHERE rev = hi) AS w1,
         avg(CAST(AWP_per_unit AS DOUBLE)) FILTER (WHERE rev = lo) AS a0, avg(CAST(AWP_per_unit AS DOUBLE)) FILTER (WHERE rev = hi) AS a1
  FROM rows_ r JOIN ends e USING (HCPCS_Code, NDC2, period_date) GROUP BY HCPCS_Code, NDC2, e.period_date, lo, hi
),
moves AS (
  SELECT period_date, restated, CASE WHEN restated AND w0 <> 0 THEN (w1 - w0) / w0 * 100 END AS w,
         CASE WHEN restated AND a0 <> 0 THEN (a1 - a0) / a0 * 100 END AS a FROM prices
)
SELECT period_date, count(*) AS packages, count(*) FILTER (WHERE restated) AS restated, round(avg(w), 4) AS wac_mean_move,
       round(avg(abs(w)), 4) AS wac_mean_abs_move, round(avg(a), 4) AS awp_mean_move, round(avg(abs(a)), 4) AS awp_mean_abs_move
FROM moves GROUP BY period_date"""

PAYMENT_MARGIN = STAGED_CTE + f"""
, g AS (
  SELECT HCPCS_Code, Quarter, list_sort(list(Payment_Limit) FILTER (WHERE Payment_Limit <> 0)) AS p,
         list_sort(list(WAC_per_unit) FILTER (WHERE WAC_per_unit IS NOT NULL)) AS w
  FROM staged WHERE period_date IS NOT NULL GROUP BY ALL
),
m AS (SELECT HCPCS_Code, Quarter, {_dec4(_median_select('p', 2))} AS payment_limit, {_dec4(_median_select('w', 2))} AS median_wac FROM g),
packages AS (
  SELECT HCPCS_Code, Quarter, NDC2, min(WAC_per_unit) AS lowest FROM staged
  WHERE period_date IS NOT NULL AND NDC2 IS NOT NULL AND WAC_per_unit IS NOT NULL GROUP BY ALL
)
SELECT m.HCPCS_Code, m.Quarter, payment_limit, median_wac, payment_limit - median_wac AS margin, count(NDC2) AS packages,
       count(*) FILTER (WHERE lowest > payment_limit) AS packages_below_cost
FROM m LEFT JOIN packages p ON p.HCPCS_Code = m.HCPCS_Code AND p.Quarter = m.Quarter GROUP BY ALL"""

MANUFACTURER_SPELLINGS = f"""
WITH names AS (
  SELECT LABELER_NAME, regexp_replace(lower(LABELER_NAME), '[\\s\\x0B\\x85\\pZ\\pP]', '', 'g') AS company_key, count(*) AS n,
         count(DISTINCT HCPCS_Code) AS codes
  FROM drug_price_feed WHERE {_VALID} AND LABELER_NAME IS NOT NULL GROUP BY LABELER_NAME
)
SELECT LABELER_NAME, first_value(LABELER_NAME) OVER (PARTITION BY company_key ORDER BY n DESC, LABELER_NAME) AS company,
       count(*) OVER (PARTITION BY company_key) AS spellings, n AS rows, codes
FROM names WHERE company_key <> '' QUALIFY spellings > 1"""


LATEST_PERIOD_PREVIEWS = f"""
WITH h AS (
  SELECT *, row_number() OVER (ORDER BY {_qlabel_idx('Quarter')} DESC NULLS LAST, HCPCS_Code, Quarter) AS position FROM price_history
),
s AS (
  SELECT *, {_period('month_year')} AS d, row_number() OVER (ORDER BY {_period('month_year')} DESC NULLS LAST, HCPCS_Code, month_year) AS position
  FROM price_snapshot
)
SELECT 'price_history' AS table_name, position, HCPCS_Code, NULL AS month_year, Quarter, hcpcs_drug FROM h WHERE position <= 10
UNION ALL
SELECT 'price_snapshot', position, HCPCS_Code, month_year, {_qlabel('d')}, hcpcs_drug FROM s WHERE position <= 20"""

FEED_CODE_COVERAGE = f"""
WITH codes AS (
  SELECT DISTINCT HCPCS_Code, {_qlabel(_period('month_year'))} AS Quarter, {_VALID} AS valid FROM drug_price_feed
  WHERE HCPCS_Code IS NOT NULL AND {_period('month_year')} IS NOT NULL
),
per_code AS (
  SELECT HCPCS_Code, Quarter, bool_or(valid) AS rebuilt, EXISTS (
    SELECT 1 FROM price_history h WHERE h.HCPCS_Code = c.HCPCS_Code AND h.Quarter = c.Quarter) AS stored
  FROM codes c GROUP BY ALL
)
SELECT Quarter, count(*) AS feed_codes, count(*) FILTER (WHERE NOT stored) AS missing_before,
       count(*) FILTER (WHERE NOT stored AND NOT rebuilt) AS missing_after,
       coalesce(list_sort(list(HCPCS_Code) FILTER (WHERE NOT stored AND NOT rebuilt)), []) AS lost_codes
FROM per_code GROUP BY Quarter"""

# The previous month, its ASP and the current ASP of each code.
PREVIOUS_MONTH_ASP = _WHOLE_TEXT_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY HCPCS_Code ORDER BY period_date DESC NULLS LAST, {_LEGACY_ORDER}) AS rn FROM typed
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
prev AS (
  SELECT r.HCPCS_Code, arg_min(struct_pack(d := r.period_date, a := r.listed_ASP), r.rn) AS p
  FROM ranked r JOIN cur c ON c.HCPCS_Code = r.HCPCS_Code WHERE r.period_date < c.period_date GROUP BY r.HCPCS_Code
)
SELECT c.HCPCS_Code, p.d AS previous_period_date, p.a AS ASP_per_Unit_Previous_Quarter, c.listed_ASP AS ASP_per_Unit_Current_Quarter
FROM cur c LEFT JOIN prev ON prev.HCPCS_Code = c.HCPCS_Code"""


def quarterly_history_before(moment: str) -> str:
    """The quarterly history of the feed rows that were loaded before a moment."""
    return _staged_cte(f"loaded_at < TIMESTAMP '{moment}'") + _HISTORY_BODY + """
SELECT HCPCS_Code, Quarter, Manufacturer, hcpcs_drug, ASP, Median_WAC, Median_AWP FROM history"""


BY_QUERY = {
    "latest_period_previews": LATEST_PERIOD_PREVIEWS,
    "feed_code_coverage": FEED_CODE_COVERAGE,
    "package_price_spans": PACKAGE_PRICE_SPANS,
    "restatement_report": RESTATEMENT_REPORT,
    "payment_margin": PAYMENT_MARGIN,
    "manufacturer_spellings": MANUFACTURER_SPELLINGS,
    "slice_prices": SLICE_PRICES,
    "sample_rows": SAMPLE_ROWS,
    "code_drilldown": CODE_DRILLDOWN,
    "refreshed_snapshot": REFRESHED_SNAPSHOT,
    "late_row_impact": LATE_ROW_IMPACT,
    "upsert_history_changed_only": UPSERT_HISTORY_CHANGED_ONLY,
    "upsert_history": UPSERT_HISTORY,
    "upsert_counts": UPSERT_COUNTS,
    "retain_latest_quarter": RETAIN_LATEST_QUARTER,
    "pricing_table": PRICING_TABLE,
    "pricing_snapshot_all_months": PRICING_SNAPSHOT_ALL_MONTHS,
    "month_snapshot": MONTH_SNAPSHOT,
    "read_feed": READ_FEED,
    "one_row_per_key": ONE_ROW_PER_KEY,
    "drug_history": DRUG_HISTORY,
    "search_drugs": SEARCH_DRUGS,
    "relate_by_code": RELATE_BY_CODE,
    "recency_rank": RECENCY_RANK,
    "top_asp_changes": TOP_ASP_CHANGES,
    "brand_price_ratios": BRAND_PRICE_RATIOS,
    "asp_trend": ASP_TREND,
    "wac_trend": WAC_TREND,
    "awp_trend": AWP_TREND,
    "quarterly_trend": QUARTERLY_TREND,
    "table_freshness": TABLE_FRESHNESS,
    "recent_log_entries": RECENT_LOG_ENTRIES,
    "runs_on_day": RUNS_ON_DAY,
    "code_reconciliation": CODE_RECONCILIATION,
    "history_changes": HISTORY_CHANGES,
    "unclassified_codes": UNCLASSIFIED_CODES,
    "rejected_feed_rows": REJECTED_FEED_ROWS,
    "snapshot_change_check": SNAPSHOT_CHANGE_CHECK,
    "snapshot_ratio_check": SNAPSHOT_RATIO_CHECK,
    "quarter_coverage_gaps": QUARTER_COVERAGE_GAPS,
    "retention_preview": RETENTION_PREVIEW,
    "month_format_profile": MONTH_FORMAT_PROFILE,
    "quarter_profile": QUARTER_PROFILE,
    "month_distribution": MONTH_DISTRIBUTION,
    "latest_feed_month": LATEST_FEED_MONTH,
    "table_summary": TABLE_SUMMARY,
    "empty_price_rows": EMPTY_PRICE_ROWS,
    "missing_ratio_rows": MISSING_RATIO_ROWS,
    "unit_prices": UNIT_PRICES,
    "derived_asp": DERIVED_ASP,
    "listed_asp": LISTED_ASP,
    "drug_label": DRUG_LABEL,
    "last_price_change": LAST_PRICE_CHANGE,
    "months_by_quarter": MONTHS_BY_QUARTER,
    "distinct_price_rows": DISTINCT_PRICE_ROWS,
    "period_spine": PERIOD_SPINE,
    "stage_feed": STAGE_FEED,
    "valid_feed_rows": VALID_FEED_ROWS,
    "parse_period": PARSE_PERIOD,
    "parse_effect_date": PARSE_EFFECT_DATE,
    "quarter_keys": QUARTER_KEYS,
    "monthly_medians": MONTHLY_MEDIANS,
    "first_month_rows": FIRST_MONTH_ROWS,
    "quarterly_medians": QUARTERLY_MEDIANS,
    "quarterly_asp": QUARTERLY_ASP,
    "quarterly_history": QUARTERLY_HISTORY,
    "replace_history_table": QUARTERLY_HISTORY,
    "pricing_snapshot": PRICING_SNAPSHOT,
    "consolidated_drugs": CONSOLIDATED_DRUGS,
    "asp_series": ASP_SERIES,
    "wac_series": WAC_SERIES,
    "awp_series": AWP_SERIES,
    "unified_series": UNIFIED_SERIES,
    "complete_records": COMPLETE_RECORDS,
    "feed_extent": FEED_EXTENT,
    "quarter_calendar": QUARTER_CALENDAR,
    "month_separator_counts": MONTH_SEPARATOR_COUNTS,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS,
    "shared_codes": SHARED_CODES,
    "orphan_codes": ORPHAN_CODES,
    "grain_comparison": GRAIN_COMPARISON,
    "table_row_counts": TABLE_ROW_COUNTS,
    "history_measures": HISTORY_MEASURES,
    "previous_quarter_asp": PREVIOUS_QUARTER_ASP,
    "load_drug_class": LOAD_DRUG_CLASS,
    "run_status": RUN_STATUS,
    "open_runs": OPEN_RUNS,
    "refresh_progress": REFRESH_PROGRESS,
    "evolve_log_table": EVOLVE_LOG_TABLE,
}
