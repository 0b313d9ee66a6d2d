import datetime
import hashlib
import random
import re

from pyspark.sql import functions as F

from handlog.llm.pseudonyms import permute, pseudonymised

KEY = "key for the test"


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [tuple(r) for r in pseudonymised(rows, KEY).orderBy("doc_id").select("text", "n_replaced").collect()]


def luhn_holds(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(270 * 271).select(F.floor(F.col("id") / 271).alias("l"), (F.col("id") % 271).alias("r"))
    mixed = pairs.select(permute(F.col("l"), F.col("r"), (F.lit(270), F.lit(271)), KEY, "date").alias("p")).distinct()
    assert mixed.where("p.a between 0 and 269 and p.b between 0 and 270").count() == 270 * 271


def test_formats_stay(spark):
    # All values are made up for the test.
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    numbers = ["4111111111111111", "4111-1111-1111-1111", "123-45-6789", *(digits(n) for n in range(13, 20) for _ in range(20))]
    dates = ["2024-02-29", "1900-01-01", "2099-12-31", "31.12.1999"]
    others = ["10.0.0.255", "+1 (017) 555-7713", "ann.34@mail7.example.com", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]
    values = numbers + dates + others
    for old, (new, n) in zip(values, replaced(spark, [f"a {v}, b" for v in values])):
        new = new[2:-3]
        assert n == 1 and new != old
        if old in numbers:
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old) and luhn_holds(new) == luhn_holds(old)
        elif old in dates:
            datetime.datetime.strptime(new, "%Y-%m-%d" if "-" in old else "%d.%m.%Y")
    ip, phone, email, token = (t[2:-3] for t, _ in replaced(spark, [f"a {v}, b" for v in others]))
    assert all(0 <= int(x) <= 255 for x in ip.split(".")) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone)
    assert email.endswith("@mail7.example.com") and re.fullmatch("[0-9A-F]{40}", token)


def test_equal_values_stay_linked_and_the_rest_stays(spark):
    # The numbers are made up for the test.
    (one, n), (two, _) = replaced(spark, ["x\n4111111111111111!! é 4111111111111111", "(4111111111111111)"])
    number = two[1:-1]
    assert one == f"x\n{number}!! é {number}" and n == 2
    plain = ["2023-02-30 and 2.0. and 12345", "v1.2.3.4.5", "", None, "x" * 100_000]
    assert [t for t, _ in replaced(spark, plain)] == plain
    assert replaced(spark, ["2023-02-30"])[0][0] == "2023-02-30"


def test_empty_table_and_other_columns(spark):
    rows = spark.createDataFrame([], "text string, a long, b long")
    assert pseudonymised(rows, KEY).columns == ["text", "a", "b", "n_replaced"] and pseudonymised(rows, KEY).count() == 0


def test_very_long_matches_and_near_matches(spark):
    # Made up for the test.
    dots, local = "x@" + "a." * 100_000, "a.%" * 100_000
    (one, n), (two, m), (three, k) = replaced(spark, [dots, dots + "com", f"{local}@b.org"])
    assert (one, n) == (dots, 0)
    assert m == 1 and two.endswith(dots[1:] + "com") and k == 1 and three.endswith("@b.org") and len(three) < 100


def test_a_column_of_the_same_name_is_replaced(spark):
    rows = spark.createDataFrame([("on 2024-02-29", 7)], "text string, n_replaced int")
    assert pseudonymised(rows, KEY).select("n_replaced").first()[0] == 1


def permuted(digits):
    """A string of digits under the same keyed rounds, in plain Python."""
    half = len(digits) // 2
    sizes = 10**half, 10 ** (len(digits) - half)
    parts = [int(digits[:half]), int(digits[half:])]
    for i in range(8):
        text = "|".join(map(str, (KEY, "number", i, parts[1 - i % 2], *sizes)))
        shift = int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)
        parts[i % 2] = (parts[i % 2] + shift) % sizes[i % 2]
    return f"{parts[0]:0{half}}{parts[1]:0{len(digits) - half}}"


def test_numbers_match_brute_force(spark):
    # All values are made up for the test.
    rng = random.Random(9)
    numbers = ["".join(rng.choices("0123456789", k=rng.randrange(13, 20))) for _ in range(60)]
    for old, (new, _) in zip(numbers, replaced(spark, numbers)):
        assert new[:-1] == permuted(old[:-1]) and luhn_holds(new) == luhn_holds(old)
