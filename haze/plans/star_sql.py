"""Plain SQL statements of the star-schema steps, for cross-checking the jobs.

They are written for an embedded SQL engine (DuckDB dialect) reading the
same tables registered as views under their own names, and compute the same
results as the DataFrame jobs by an independent, straightforward route:
explicit columns, an UNPIVOT and a brute-force polygon test.  The tests
compare each job with its statement.
"""

from __future__ import annotations

# Wavelengths (nm) of the band columns of the wide daily table, in header order.
WIDE_BANDS = [1640, 1020, 870, 865, 779, 709, 681, 675, 667, 620, 560, 555, 551, 532, 510, 500,
              490, 443, 440, 412, 400, 380, 340]
TEXT_BANDS = {1640}


def _clean(col: str) -> str:
    return f"CASE WHEN (NOT isfinite({col}) AND NOT isinf({col})) OR {col} = -999 THEN NULL ELSE {col} END"


def _clean_text(col: str) -> str:
    t = f"trim({col})"
    num = (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN CAST({t} AS DOUBLE) "
           f"WHEN regexp_full_match(lower({t}), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE) "
           f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END")
    return _clean(f"({num})")


DATE_SQL = ("CASE WHEN regexp_full_match(Date_dd_mm_yyyy, '\\d{1,2}:\\d{1,2}:\\d{4}') "
            "THEN CAST(try_strptime(Date_dd_mm_yyyy, '%d:%m:%Y') AS DATE) END")


def _band_exprs() -> str:
    return ",\n    ".join(
        (_clean_text(f"AOD_{wl}nm") if wl in TEXT_BANDS else _clean(f"AOD_{wl}nm")) + f" AS AOD_{wl}nm"
        for wl in WIDE_BANDS)


# Common table expressions: clean wide rows, long rows, valid rows, site rows and facts.
STAR_CTES = f"""
clean_wide AS (
  SELECT AERONET_Site,
    {DATE_SQL} AS "Date",
    CASE WHEN Day_of_Year = -999 THEN NULL ELSE Day_of_Year END AS Day_of_Year,
    {_clean('Site_Latitude_Degrees')} AS Latitude,
    {_clean('Site_Longitude_Degrees')} AS Longitude,
    {_clean('Site_Elevation_m')} AS Elevation,
    {_clean('Precipitable_Water_cm')} AS Precipitable_Water,
    {_clean('Angstrom_Exponent_440_870')} AS Angstrom_Exponent,
    {_band_exprs()}
  FROM aod_daily),
unpivoted AS (
  UNPIVOT clean_wide ON {", ".join(f"AOD_{wl}nm" for wl in WIDE_BANDS)}
  INTO NAME AOD_band VALUE AOD_Value),
long AS (
  SELECT AERONET_Site, "Date", Day_of_Year, Latitude, Longitude, Elevation, Precipitable_Water,
    Angstrom_Exponent,
    CASE WHEN Angstrom_Exponent IS NULL THEN NULL WHEN Angstrom_Exponent >= 1.5 THEN 'fine'
         WHEN Angstrom_Exponent <= 1.0 THEN 'coarse' ELSE 'mixed' END AS Particle_type,
    AOD_band, Wavelength_nm,
    CASE WHEN Wavelength_nm < 400 THEN 'UV' WHEN Wavelength_nm <= 700 THEN 'VIS' ELSE 'NIR' END AS Spectral_Band,
    CASE WHEN Wavelength_nm <= 500 THEN 'fine-sensitive' WHEN Wavelength_nm >= 800 THEN 'coarse-sensitive'
         ELSE 'balanced' END AS Sensitive_Aerosol,
    AOD_Value
  FROM (SELECT *, CAST(regexp_extract(AOD_band, 'AOD_(\\d+)nm', 1) AS DOUBLE) AS Wavelength_nm FROM unpivoted)
  WHERE AOD_Value IS NOT NULL),
valid AS (SELECT * FROM long WHERE "Date" IS NOT NULL AND isfinite(AOD_Value)),
tuples AS (SELECT DISTINCT AERONET_Site, Latitude AS raw_lat, Longitude AS raw_lon, Elevation FROM valid),
repaired AS (
  SELECT *,
    CASE WHEN abs(raw_lat) > 90 AND abs(raw_lon) <= 90 THEN raw_lon ELSE raw_lat END AS Latitude,
    CASE WHEN abs(raw_lat) > 90 AND abs(raw_lon) <= 90 THEN raw_lat ELSE raw_lon END AS Longitude
  FROM tuples),
site_rows AS (
  SELECT * FROM repaired WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
fact_rows AS (
  SELECT v.*, s.Latitude AS site_lat, s.Longitude AS site_lon, s.raw_lat, s.raw_lon, s.Elevation AS site_elev,
         CASE WHEN isfinite(v.Angstrom_Exponent) THEN v.Angstrom_Exponent END AS fact_ae
  FROM valid v JOIN site_rows s ON v.AERONET_Site IS NOT DISTINCT FROM s.AERONET_Site)
"""

# Brute-force point-in-polygon of the distinct site positions against every edge.
LOCATION_CTES = """
rings AS (
  SELECT shape_id, ADMIN AS Country, CONTINENT AS Continent, rings[i] AS ring
  FROM country_shapes, LATERAL (SELECT unnest(generate_series(1, len(rings))) AS i)),
edges AS (
  SELECT shape_id, Country, Continent, ring[j].x AS x1, ring[j].y AS y1, ring[j + 1].x AS x2, ring[j + 1].y AS y2
  FROM rings, LATERAL (SELECT unnest(generate_series(1, len(ring) - 1)) AS j)),
points AS (SELECT DISTINCT Latitude, Longitude FROM site_rows),
tests AS (
  SELECT p.Latitude, p.Longitude, e.shape_id, e.Country, e.Continent,
    CASE WHEN (e.y1 > p.Latitude) <> (e.y2 > p.Latitude)
         THEN p.Longitude < e.x1 + (p.Latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) ELSE false END AS crosses,
    ((e.x2 - e.x1) * (p.Latitude - e.y1) - (e.y2 - e.y1) * (p.Longitude - e.x1) = 0
      AND p.Longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
      AND p.Latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM points p JOIN edges e ON p.Latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
per_record AS (
  SELECT Latitude, Longitude, shape_id, Country, Continent,
    CASE WHEN bool_or(on_edge) THEN 'boundary' WHEN sum(CAST(crosses AS INT)) % 2 = 1 THEN 'within' END AS status
  FROM tests GROUP BY ALL),
best AS (
  SELECT Latitude, Longitude,
    coalesce(min(Country) FILTER (WHERE status = 'within'), min(Country) FILTER (WHERE status = 'boundary')) AS Country,
    CASE WHEN count(*) FILTER (WHERE status = 'within') > 0 THEN 'within'
         WHEN count(*) FILTER (WHERE status = 'boundary') > 0 THEN 'boundary' END AS match
  FROM per_record GROUP BY ALL),
located AS (
  SELECT p.Latitude, p.Longitude, b.Country,
    (SELECT min(r.Continent) FROM per_record r WHERE r.Latitude = p.Latitude AND r.Longitude = p.Longitude
       AND r.Country = b.Country AND r.status = b.match) AS Continent, b.match
  FROM points p LEFT JOIN best b ON p.Latitude = b.Latitude AND p.Longitude = b.Longitude),
located_facts AS (
  SELECT f.*, l.Country, l.Continent FROM fact_rows f
  LEFT JOIN located l ON f.site_lat = l.Latitude AND f.site_lon = l.Longitude)
"""


def with_star(select: str, located: bool = False) -> str:
    """A full statement: the star CTEs (and locations), then ``select``."""
    ctes = STAR_CTES.strip() + (",\n" + LOCATION_CTES.strip() if located else "")
    return f"WITH {ctes}\n{select}"


LONG_READINGS_SQL = with_star(
    "SELECT AERONET_Site, \"Date\", Day_of_Year, Latitude, Longitude, Elevation, Precipitable_Water, "
    "Angstrom_Exponent, Particle_type, AOD_band, Wavelength_nm, Spectral_Band, Sensitive_Aerosol, AOD_Value FROM long")

DIM_WAVELENGTH_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY Wavelength_nm) AS INT) AS id_wavelength, * FROM "
    "(SELECT DISTINCT Wavelength_nm, Spectral_Band, Sensitive_Aerosol FROM valid)")

DIM_DATE_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY \"Date\") AS INT) AS id_date, \"Date\", "
    "CAST(year(\"Date\") AS INT) AS Year, CAST(month(\"Date\") AS INT) AS Month, "
    "CAST(day(\"Date\") AS INT) AS Day, CAST(dayofyear(\"Date\") AS INT) AS Day_of_Year "
    "FROM (SELECT DISTINCT \"Date\" FROM valid)")

SITE_LOCATIONS_SQL = with_star(
    "SELECT Latitude, Longitude, Country, Continent, match FROM located", located=True)

REJECT_REASONS_SQL = with_star(
    "SELECT reason, count(*) AS n FROM ("
    "SELECT CASE WHEN \"Date\" IS NULL THEN 'bad_date' ELSE 'non_finite' END AS reason FROM long "
    "WHERE \"Date\" IS NULL OR NOT isfinite(AOD_Value) "
    "UNION ALL SELECT 'no_site' FROM valid v WHERE NOT EXISTS "
    "(SELECT 1 FROM site_rows s WHERE v.AERONET_Site IS NOT DISTINCT FROM s.AERONET_Site)) GROUP BY reason")
