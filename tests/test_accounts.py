"""Hand-computed cases for linked customers (rows made up for the test)."""

from costlens import queries
from tests.fixtures import customer, user, write_tables


def test_customers_link_through_logins_and_domains(spark, tmp_path):
    root = str(tmp_path / "tables")
    write_tables(spark, root,
                 customers=[customer(n, f"acct{n}") for n in range(1, 9)],
                 users=[user("ann", "ann@a.example", 1), user("ann", "ann@b.example", 2),     # one login: 1 and 2
                        user("bob", "bob@b.example", 3), user("bob", "bob@b.example", 3),     # one domain: 2 and 3
                        user("cyd", "cyd@B.example", 4),                                      # another spelling
                        user("dan", "dan@", 5), user("eve", "eve@", 6),                       # empty domains
                        user("cyd", "cyd@house.example", 7), user("fay", "fay@f.example", 7),  # house users link nobody
                        user("gus", "gus@house.example", 8)])                                 # not external
    found = {tuple(r) for r in queries.linked_customers(spark, root).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)}
