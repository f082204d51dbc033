"""SQL statements of the raw-file profiles and checks, for cross-checking the DataFrame jobs.

Written for an embedded SQL engine (DuckDB dialect) reading the same tables
registered as views under their own names.
"""

from __future__ import annotations

from haze.plans.star_sql import DATE_SQL, _clean, _clean_text, with_star

SITE_ROW_COUNTS_SQL = ("SELECT AERONET_Site, count(*) AS count FROM aod_daily WHERE AERONET_Site IS NOT NULL "
                       "GROUP BY 1 ORDER BY 2 DESC, 1")

TIME_VALUE_COUNTS_SQL = ("SELECT Time_hh_mm_ss, count(*) AS count FROM aod_daily WHERE Time_hh_mm_ss IS NOT NULL "
                         "GROUP BY 1 ORDER BY 2 DESC, 1")

QUALITY_LEVEL_COUNTS_SQL = ("SELECT Data_Quality_Level, count(*) AS count FROM aod_daily "
                            "WHERE Data_Quality_Level IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1")

SITE_FILTER_SQL = "SELECT * FROM aod_daily WHERE AERONET_Site = 'Corvane_Basin_Observatory'"

DAY_OF_YEAR_MISMATCH_SQL = f"""
SELECT AERONET_Site, count(*) AS rows,
  count(*) FILTER (WHERE Day_of_Year IS NULL OR Day_of_Year <> dayofyear(d)) AS mismatches
FROM (SELECT AERONET_Site, Day_of_Year, {DATE_SQL} AS d FROM aod_daily) WHERE d IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE Day_of_Year IS NULL OR Day_of_Year <> dayofyear(d)) > 0"""

ANGSTROM_CONSISTENCY_SQL = f"""
SELECT AERONET_Site, count(*) AS n, avg(diff) AS mean_abs_diff, max(diff) AS max_abs_diff
FROM (SELECT AERONET_Site, abs(-ln(a440 / a870) / ln(440.0 / 870.0) - ae) AS diff
      FROM (SELECT AERONET_Site, {_clean('AOD_440nm')} AS a440, {_clean('AOD_870nm')} AS a870,
                   {_clean('Angstrom_Exponent_440_870')} AS ae FROM aod_daily)
      WHERE isfinite(a440) AND a440 > 0 AND isfinite(a870) AND a870 > 0 AND isfinite(ae))
GROUP BY 1"""

AOD_550_SQL = f"""
SELECT AERONET_Site, {DATE_SQL} AS "Date", AERONET_Instrument_Number, a500 * pow(550.0 / 500.0, -ae) AS AOD_550
FROM (SELECT *, {_clean('AOD_500nm')} AS a500, {_clean('Angstrom_Exponent_440_870')} AS ae FROM aod_daily)
WHERE isfinite(a500) AND a500 > 0 AND isfinite(ae)"""

BAND_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT 'AOD_{wl}nm' AS column_name, {wl} AS wavelength_nm, count(*) AS rows, "
    f"count({_clean_text(f'AOD_{wl}nm') if wl == 1640 else _clean(f'AOD_{wl}nm')}) AS present FROM aod_daily"
    for wl in (1640, 1020, 870, 865, 779, 709, 681, 675, 667, 620, 560, 555, 551, 532, 510, 500, 490, 443, 440,
               412, 400, 380, 340))

MONTHLY_CLIMATOLOGY_SQL = with_star(
    "SELECT AERONET_Site, CAST(month(\"Date\") AS INT) AS Month, count(*) AS n, count(DISTINCT year(\"Date\")) AS n_years, "
    "avg(AOD_Value) AS mean_aod, stddev_samp(AOD_Value) AS sd_aod FROM valid WHERE Wavelength_nm = 500 GROUP BY 1, 2")

SITE_DAY_COMPLETENESS_SQL = with_star("""
SELECT AERONET_Site, Year, CAST(count(*) AS INT) AS days_observed, CAST(days_in_year AS INT) AS days_in_year,
  count(*) / days_in_year AS coverage
FROM (SELECT DISTINCT AERONET_Site, "Date", CAST(year("Date") AS INT) AS Year,
        CASE WHEN dayofyear(make_date(year("Date"), 12, 31)) = 366 THEN 366 ELSE 365 END AS days_in_year
      FROM valid WHERE AERONET_Site IS NOT NULL)
GROUP BY AERONET_Site, Year, days_in_year""")

APPROX_DISTINCT_EXACT_SQL = with_star(
    "SELECT CAST(year(\"Date\") AS INT) AS Year, count(DISTINCT AERONET_Site) AS approx_sites FROM valid "
    "WHERE AERONET_Site IS NOT NULL GROUP BY 1")
