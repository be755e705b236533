"""Repaired street names against a comparison with every known name. All names are made up."""

from __future__ import annotations

import random

from velolake.plans.address_repair import repair_addresses, repair_names, with_repaired_places


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_every_name_within_one_edit_is_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("AÑB ") for _ in range(rng.randint(0, 6)))
    known, typed = {word() for _ in range(60)}, {word() for _ in range(400)}
    frame = lambda names: spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    want = {}
    for name in typed:
        near = min((k for k in known if one_edit_apart(name, k)), default=None)
        want[name] = (name, 0) if name in known else (near, None if near is None else 1)
    got = {r.name: (r.repaired, r.edits) for r in repair_names(frame(typed), frame(known)).collect()}
    assert got == want and {edits for _, edits in got.values()} == {0, 1, None}


def test_swapped_letters_are_two_edits(spark):
    frame = lambda *names: spark.createDataFrame([(n,) for n in names], "name string")
    assert [tuple(r) for r in repair_names(frame("ELM"), frame("EML")).collect()] == [("ELM", None, None)]
    assert repair_names(frame("ELM"), frame("EML").limit(0)).first().repaired is None


GAZETTEER = [("100 Main St Dallas, TX", 2.0, 2.0), ("100  main st Dallas, TX ", 1.0, 9.0), ("200 Main St Dallas, TX", None, 1.0), ("300 Oak St Dallas, TX", 3.0, 3.0), ("Main St Dallas, TX", 0.0, 0.0)]


def test_repaired_street_takes_the_place_of_its_block(spark):
    gazetteer = spark.createDataFrame(GAZETTEER, "address string, latitude double, longitude double")
    typed = spark.createDataFrame([(100, "MIAN ST DALLAS, TX"), (100, "MAN ST DALLAS, TX"), (200, "MAIN ST DALLAS, TX"), (300, "OAKK ST DALLAS, TX")], "block long, street string")
    got = {(r.block, r.street.split(" DALLAS")[0]): tuple(r)[2:] for r in repair_addresses(typed, gazetteer).collect()}
    assert got == {
        (100, "MIAN ST"): (None, None, None, None), (100, "MAN ST"): ("MAIN ST DALLAS, TX", 1, 1.0, 9.0),
        (200, "MAIN ST"): ("MAIN ST DALLAS, TX", 0, None, None), (300, "OAKK ST"): ("OAK ST DALLAS, TX", 1, 3.0, 3.0),
    }


def test_calls_keep_their_rows_and_gain_places(spark):
    gazetteer = spark.createDataFrame(GAZETTEER, "address string, latitude double, longitude double")
    rows = [("a", "100 Man St Dallas, TX", None, None), ("a", "100 Man St Dallas, TX", None, None), ("b", "100 Man St Dallas, TX", 7.0, 7.0), ("c", None, None, None), ("d", "9 Elsewhere Dallas, TX", None, None)]
    got = with_repaired_places(spark.createDataFrame(rows, "n string, address string, latitude double, longitude double"), gazetteer)
    assert sorted((r.n, r.latitude, r.longitude) for r in got.collect() if r.latitude) == [("a", 1.0, 9.0), ("a", 1.0, 9.0), ("b", 7.0, 7.0)]
    assert got.count() == 5 and got.columns == ["n", "address", "latitude", "longitude"]
