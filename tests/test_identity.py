"""Test the identity resolution jobs against brute-force results. All people and addresses are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from forecourt.identity import queries
from forecourt.identity.fuzzy import (
    MATCH_FIELDS,
    _find_shared_blocking_keys,
    find_probable_duplicates,
)
from forecourt.identity.groups import cluster_identities
from forecourt.identity.master import build_master, master_table
from forecourt.operators.frames import literal_frame
from tests.support import (
    assert_rows,
    data_dir,
    select,
    settings,
    get_shuffle_keys,
    compute_reference_components,
)

_PEOPLE_SCHEMA = "ID bigint, CustomerID bigint, Name string, Dob date, Address string, City string, CreatedAt timestamp_ntz"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def test_identity_clusters(spark, folder):
    edges = select(
        folder,
        """-- uses: clean_customers, clean_addresses
        WITH p AS (
            SELECT c.ID, lower(strip_accents(Name)) AS name, Dob, lower(strip_accents(Address || '|' || City)) AS place
            FROM clean_customers c LEFT JOIN clean_addresses ON CustomerID = c.ID WHERE c.ID IS NOT NULL
        )
        SELECT DISTINCT a.ID, b.ID FROM p a, p b
        WHERE a.ID = b.ID OR list_sum([(a.name = b.name)::INT, (a.Dob = b.Dob)::INT, (a.place = b.place)::INT]) >= 2""",
    )
    components = compute_reference_components({src for src, _ in edges}, edges)
    cluster_sizes = Counter(components.values())
    expected = [
        (customer_id, cluster_id, cluster_sizes[cluster_id])
        for customer_id, cluster_id in components.items()
    ]
    assert_rows(queries.customer_identity_clusters(spark, folder), expected)
    assert_rows(
        queries.merge_duplicate_customers(spark, folder).select(
            "master_id", "merged_ids"
        ),
        cluster_sizes.items(),
    )


def test_catch_all_id_is_linked_without_cross_joining_names_and_addresses(spark):
    catch_all_rows = [
        (1, 1, f"Name {i}", None, f"Road {i}", "Town", None) for i in range(30_000)
    ]
    other_rows = [
        (2, 2, "NAME 7", None, "road 9", "Town", None),
        (3, 3, "Name 8", None, "Road 8", "Village", None),
    ]
    people_df = literal_frame(spark, catch_all_rows + other_rows, _PEOPLE_SCHEMA)
    assert_rows(
        cluster_identities(people_df, people_df), [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    )


def test_master_uses_latest_values_and_preserves_all_rows(spark, warehouse):
    dob = date(1990, 1, 2)
    earlier = datetime(2024, 1, 1)
    later = datetime(2025, 1, 1)
    rows = [
        (5, 5, "ANA", dob, "Old Road", "Town", earlier),
        (3, 3, "Ana", dob, "New Road", None, later),
        (5, 5, None, date(1900, 1, 1), None, "Village", later),
        (8, 8, None, None, None, None, None),
        (None, 9, "Nobody", None, "Lost Lane", "Town", later),
    ]
    people_df = literal_frame(spark, rows, _PEOPLE_SCHEMA)
    clean_tables = {
        "Customers": people_df.select("ID", "Name", "Dob", "CreatedAt"),
        "CustomerAddresses": people_df.drop("Dob").withColumnRenamed(
            "Name", "Province"
        ),
        "Sales": people_df.select("CustomerID"),
        "AfterSales": people_df.select(people_df.ID.alias("CustomerID")).distinct(),
    }
    row_counts = build_master(warehouse, clean_tables)
    assert row_counts == {
        "MasterIds": 3,
        "CustomerAddresses": 5,
        "Sales": 5,
        "AfterSales": 4,
        "CustomerMaster": 2,
    }
    expected = [
        (3, 2, "Ana", dob, "New Road", None, "Ana", 3, 3, 2),
        (8, 1, None, None, None, None, None, 1, 1, 1),
    ]
    assert_rows(master_table(warehouse).read(), expected)
    assert_rows(
        master_table(warehouse, "Sales").read(),
        [(5, 3), (3, 3), (5, 3), (8, 8), (9, None)],
    )


def test_vehicle_sharing_groups(spark, folder):
    customers_by_vin = defaultdict(set)
    customer_vins_sql = "SELECT CustomerID, Vin FROM clean_sales UNION SELECT CustomerID, Vin FROM clean_services"
    for customer_id, vin in select(
        folder, f"-- uses: clean_sales, clean_services\n{customer_vins_sql}"
    ):
        if (
            customer_id is not None
            and re.fullmatch("[A-Za-z0-9]{17}", vin or "")
            and len(set(vin.upper())) > 1
        ):
            customers_by_vin[vin.upper()].add(customer_id)
    edges = [
        (src, dst) for ids in customers_by_vin.values() for src in ids for dst in ids
    ]
    components = compute_reference_components({src for src, _ in edges}, edges)
    customer_counts = Counter(components.values())
    vehicle_counts = Counter(components[min(ids)] for ids in customers_by_vin.values())
    expected = [
        (customer_id, group_id, customer_counts[group_id], vehicle_counts[group_id])
        for customer_id, group_id in components.items()
    ]
    assert_rows(queries.vehicle_sharing_groups(spark, folder), expected)


def test_fuzzy_matching_finds_injected_duplicates_but_not_name_only_or_address_only_matches(
    spark,
):
    rng = random.Random(5)

    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    def generate_person():
        return (
            f"{generate_word()} {generate_word()}",
            date(1940, 1, 1) + timedelta(rng.randrange(25_000)),
            f"7 {generate_word()} Road",
        )

    people = {i: generate_person() for i in range(2000)}
    for i in range(40):
        name, dob, address = people[i]
        address_variant = f"{address.split()[1].upper()} Rd. No. 7"
        people[5000 + i] = [
            (name[:3] + name[4:], dob, address_variant),
            (name[:2] + name[3] + name[2] + name[4:], dob, generate_person()[2]),
            (" ".join(reversed(name.split())), dob + timedelta(1), address_variant),
            (name.upper().replace("A", "Á"), None, address),
        ][i % 4]
        people[6000 + i] = (people[100 + i][0], *generate_person()[1:])
        people[7000 + i] = (*generate_person()[:2], people[200 + i][2])
    people |= {
        8000 + i: ("Common Name", date(1900, 1, 1), generate_person()[2])
        for i in range(1000)
    }

    rows = [
        (customer_id, customer_id, *people[customer_id], "Town", None)
        for customer_id in people
    ]
    # One customer changed name and address, and has a second ID that still uses the old values.
    name, _, address = generate_person()
    rows += [
        (customer_id, customer_id, name, None, address, "Town", datetime(2021, 1, 1))
        for customer_id in (9000, 9001)
    ]
    rows.append((9000, 9000, *generate_person(), "Town", datetime(2025, 1, 1)))

    people_df = literal_frame(spark, rows, _PEOPLE_SCHEMA)
    pairs = find_probable_duplicates(people_df, people_df).collect()
    expected_pairs = {(i, 5000 + i) for i in range(40)} | {(9000, 9001)}
    assert {(pair.customer_id, pair.other_id) for pair in pairs} == expected_pairs
    assert all(0.5 <= pair.score <= 1 for pair in pairs)


def test_fuzzy_matching_shuffles_blocking_keys_and_their_combinations_once(spark):
    dob = date(1980, 2, 3)
    rows = [
        (i, i, name, dob, "1 Elm Road", "Town", None)
        for i, name in enumerate(["Anna Lee", "Ana Lee"])
    ]
    people_df = literal_frame(
        spark,
        rows + [(i, i, None, None, None, None, None) for i in range(2, 200)],
        _PEOPLE_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        blocking_keys_df = _find_shared_blocking_keys(
            people_df.select("ID", "Name").toDF("id", "name"), MATCH_FIELDS[0], 200
        )
        pairs_df = find_probable_duplicates(people_df, people_df)
        shuffle_keys = get_shuffle_keys(blocking_keys_df) + get_shuffle_keys(pairs_df)
    assert [keys for keys in shuffle_keys if re.search("clue|rarest", keys)] == [
        "clue",
        "rarest",
    ]
    assert_rows(pairs_df.drop("score"), [(0, 1, "similar", "same", "same")])


def test_fuzzy_matching_links_exact_duplicates(spark):
    input_dir = data_dir("sf0.01")
    exact_matches = select(
        input_dir,
        """-- uses: clean_customers, clean_addresses
        SELECT DISTINCT min(c.ID), max(c.ID) FROM clean_customers c JOIN clean_addresses ON CustomerID = c.ID
        WHERE Name || Dob || Address || City IS NOT NULL
        GROUP BY Name, Dob, Address, City HAVING min(c.ID) < max(c.ID)""",
    )
    edges = [
        pair[:2] for pair in queries.match_customers_fuzzy(spark, input_dir).collect()
    ]
    components = compute_reference_components(
        {customer_id for pair in edges + exact_matches for customer_id in pair}, edges
    )
    assert exact_matches and all(
        components[src] == components[dst] for src, dst in exact_matches
    )
