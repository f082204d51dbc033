"""Point-in-polygon assignment on hand-made boundaries: holes, islands, shared edges, concavity."""

from haze.operators.spatial import assign_countries

SHAPES_SCHEMA = "shape_id bigint, ADMIN string, CONTINENT string, rings array<array<struct<x:double,y:double>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def shapes(spark):
    a = [ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]
    b = [ring((10, 0), (20, 0), (15, 5), (20, 10), (10, 10), (10, 0)), ring((30, 0), (32, 0), (31, 2), (30, 0))]
    return spark.createDataFrame([(1, "A", "West", a), (2, "B", "East", b)], SHAPES_SCHEMA)


CASES = [  # (x, y, country, match)
    (2, 2, "A", "within"), (2, 4, "A", "within"), (5, 5, None, None), (4, 5, "A", "boundary"),
    (0, 0, "A", "boundary"), (10, 5, "A", "boundary"), (12, 5, "B", "within"), (18, 5, None, None),
    (31, 1, "B", "within"), (50, 50, None, None),
]


def test_polygon_cases(spark):
    pts = spark.createDataFrame([(float(y), float(x)) for x, y, _, _ in CASES], "Latitude double, Longitude double")
    got = {(r["Longitude"], r["Latitude"]): (r["Country"], r["match"], r["Continent"])
           for r in assign_countries(pts, shapes(spark)).collect()}
    for x, y, country, match in CASES:
        c, m, cont = got[(float(x), float(y))]
        assert (c, m) == (country, match), (x, y)
        if country is not None:
            assert cont == {"A": "West", "B": "East"}[country]


def test_overlap_prefers_lowest_name_and_non_null_continent(spark):
    sq = [ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))]
    rows = [(1, "Zed", "Z", sq), (2, "Ard", None, sq), (3, "Ard", "Mid", sq)]
    df = spark.createDataFrame(rows, SHAPES_SCHEMA)
    pts = spark.createDataFrame([(1.0, 1.0)], "Latitude double, Longitude double")
    r = assign_countries(pts, df).collect()[0]
    assert (r["Country"], r["Continent"], r["match"]) == ("Ard", "Mid", "within")


def test_no_boundaries_gives_nulls(spark):
    pts = spark.createDataFrame([(1.0, 1.0)], "Latitude double, Longitude double")
    r = assign_countries(pts, None).collect()[0]
    assert r["Country"] is None and r["match"] is None


def test_ring_description(spark):
    from haze.sources.boundaries import describe_rings
    rows = [(1, "A", "West", [ring((0, 0), (10, 0), (10, 10), (0, 0)), ring((1, 1), (2, 1), (1, 1))]),
            (2, "B", None, [ring((0, 0), (1, 0), (1, 1), (0, 1))])]
    df = spark.createDataFrame(rows, SHAPES_SCHEMA).withColumnsRenamed({"ADMIN": "Country", "CONTINENT": "Continent"})
    got = {(r.shape_id, r.ring_no): r for r in describe_rings(df).collect()}
    assert (got[(1, 0)].n_points, got[(1, 0)].closed, got[(1, 0)].valid) == (4, True, True)
    assert (got[(1, 1)].n_points, got[(1, 1)].closed, got[(1, 1)].valid) == (3, True, False)
    assert (got[(2, 0)].closed, got[(2, 0)].valid, got[(2, 0)].Continent) == (False, False, None)
    assert (got[(1, 0)].min_x, got[(1, 0)].max_x, got[(1, 0)].min_y, got[(1, 0)].max_y) == (0, 10, 0, 10)
