import random

from feewise.plans.linkage import duplicate_students, same_student

SCHEMA = "doc_id string, row_no bigint, adm_no string, name string, gender string, mother_name string, father_name string, phone_no string, dob string"


def test_second_entries_are_found_and_siblings_and_namesakes_stay_apart(spark):
    rnd = random.Random(1)

    def word():  # made-up names
        return "".join(rnd.choice("bdgklmnrst") + rnd.choice("aeiou") for _ in range(rnd.randint(2, 4))).title()

    def date():
        return f"{rnd.randint(1, 28):02d}-{rnd.randint(1, 12):02d}-{rnd.randint(2008, 2019)}"

    people, expected = [], {}
    for family in range(300):
        mother, father, phone, surname = f"{word()} {word()}", f"{word()} {word()}", f"9{rnd.randrange(10**9):09d}", word()
        for child in range(rnd.choice([1, 1, 2, 3])):
            number = f"{family}-{child}"
            people.append([number, f"{word()} {surname}", rnd.choice("MF"), mother, father, phone, date()])
            expected[number] = number
    twin = [*people[0]]
    twin[0], twin[1] = "1-twin", "Zubano " + twin[1].split()[1]
    namesake = ["2-namesake", people[5][1], people[5][2], "Other Mother", "Other Father", "911", date()]
    for extra in (twin, namesake, ["3-blank", None, None, None, None, None, None], ["4-blank", "", "", "", "", "", ""]):
        people.append(extra)
        expected[extra[0]] = extra[0]
    for person in people[:480:4]:
        number, name, *rest = person
        copy = [f"x{number}", name[0] + name[2] + name[1] + name[3:], *rest]
        copy[rnd.choice([5, 6])] = None
        people.append(copy)
        expected[copy[0]] = number
    people.append(["x0-0", " " + people[0][1].upper(), *[None] * 5])  # the same number once more
    rows = [(f"roster_2025-26_{i % 3}", i, *p) for i, p in enumerate(people)] + [("roster_2025-26_0", 9999, " ", *people[0][1:])]
    got = {r["adm_no"]: r["person_id"] for r in duplicate_students(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected
    assert duplicate_students(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_details_say_nothing():
    assert abs(same_student([(None,) * 6], [1])[0] - 1 / 3) < 0.2
    assert same_student([], []).shape == (0,)
