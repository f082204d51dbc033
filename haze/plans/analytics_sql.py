"""SQL statements of the star analyses, for cross-checking the DataFrame jobs."""

from __future__ import annotations

from haze.plans.star_sql import with_star

MEAN_AOD_BY_YEAR_SQL = with_star(
    "SELECT CAST(year(\"Date\") AS INT) AS Year, avg(AOD_Value) AS Avg_AOD FROM fact_rows GROUP BY 1 ORDER BY 1")

AOD_VS_ANGSTROM_SQL = with_star(
    "SELECT AOD_Value, fact_ae AS Angstrom_Exponent, Sensitive_Aerosol FROM fact_rows WHERE fact_ae IS NOT NULL")

AOD_BY_CONTINENT_SQL = with_star("SELECT Continent, AOD_Value FROM located_facts", located=True)

AOD_CONTINENT_BOX_SQL = with_star("""
SELECT Continent, n, q1, median, q3,
  least((SELECT min(AOD_Value) FROM located_facts x WHERE x.Continent = s.Continent AND x.AOD_Value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
  greatest((SELECT max(AOD_Value) FROM located_facts x WHERE x.Continent = s.Continent AND x.AOD_Value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
  (SELECT count(*) FROM located_facts x WHERE x.Continent = s.Continent
     AND (x.AOD_Value < q1 - 1.5 * (q3 - q1) OR x.AOD_Value > q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT Continent, count(*) AS n, quantile_cont(AOD_Value, 0.25) AS q1, quantile_cont(AOD_Value, 0.5) AS median,
        quantile_cont(AOD_Value, 0.75) AS q3
      FROM located_facts WHERE Continent IS NOT NULL GROUP BY Continent) s""", located=True)

ANGSTROM_BY_WAVELENGTH_SQL = with_star(
    "SELECT Wavelength_nm, fact_ae AS Angstrom_Exponent, Sensitive_Aerosol FROM fact_rows WHERE fact_ae IS NOT NULL")

ANGSTROM_MEAN_SD_SQL = with_star(
    "SELECT Wavelength_nm, Sensitive_Aerosol, count(*) AS n, avg(fact_ae) AS mean_ae, stddev_samp(fact_ae) AS sd_ae, "
    "avg(fact_ae) - stddev_samp(fact_ae) AS low, avg(fact_ae) + stddev_samp(fact_ae) AS high "
    "FROM fact_rows WHERE fact_ae IS NOT NULL GROUP BY 1, 2")

AOD_BY_YEAR_CONTINENT_SQL = with_star(
    "SELECT CAST(year(\"Date\") AS INT) AS Year, Continent, count(*) AS n, avg(AOD_Value) AS Avg_AOD "
    "FROM located_facts GROUP BY 1, 2", located=True)

PARTICLE_SHARE_SQL = with_star(
    "SELECT Continent, Particle_type, count(*) AS n, "
    "count(*) / sum(count(*)) OVER (PARTITION BY Continent) AS share FROM located_facts GROUP BY 1, 2", located=True)

AOD_BY_BAND_YEAR_SQL = with_star(
    "SELECT Spectral_Band, CAST(year(\"Date\") AS INT) AS Year, count(*) AS n, avg(AOD_Value) AS Avg_AOD, "
    "max(AOD_Value) AS Max_AOD FROM fact_rows GROUP BY 1, 2")

COUNTRY_YEAR_SQL = with_star(
    "SELECT Country, CAST(year(\"Date\") AS INT) AS Year, "
    "count(DISTINCT (AERONET_Site, raw_lat, raw_lon, site_elev)) AS n_sites, count(*) AS n_facts, "
    "avg(AOD_Value) AS avg_aod, count(*) FILTER (WHERE Particle_type = 'fine') / count(Particle_type) AS fine_share "
    "FROM located_facts GROUP BY 1, 2", located=True)

SPECTRAL_PROFILE_SQL = with_star(
    "SELECT Continent, Wavelength_nm, count(*) AS n, avg(AOD_Value) AS avg_aod, stddev_samp(AOD_Value) AS sd_aod "
    "FROM located_facts GROUP BY 1, 2", located=True)

YEAR_OVER_YEAR_SQL = with_star("""
SELECT a.Continent, a.Year, a.avg_aod, b.avg_aod AS prev_avg_aod, a.avg_aod - b.avg_aod AS change
FROM (SELECT Continent, CAST(year("Date") AS INT) AS Year, avg(AOD_Value) AS avg_aod FROM located_facts GROUP BY 1, 2) a
LEFT JOIN (SELECT Continent, CAST(year("Date") AS INT) AS Year, avg(AOD_Value) AS avg_aod FROM located_facts GROUP BY 1, 2) b
  ON a.Continent IS NOT DISTINCT FROM b.Continent AND b.Year = a.Year - 1""", located=True)

SEASONAL_CYCLE_SQL = with_star("""
SELECT Continent, Month, count(*) AS n_sites, avg(site_mean) AS mean_aod500, stddev_samp(site_mean) AS sd_between_sites
FROM (SELECT Continent, AERONET_Site, raw_lat, raw_lon, site_elev, CAST(month("Date") AS INT) AS Month,
             avg(AOD_Value) AS site_mean
      FROM located_facts WHERE Wavelength_nm = 500 GROUP BY ALL)
GROUP BY Continent, Month""", located=True)
