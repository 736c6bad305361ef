"""The ticket dossier, worked out by hand, and how its rows travel.

Tickets, people and messages are made up for the test.
"""

import pytest

from small_service import march
from ticketlake.plans.reports import ticket_dossier
from ticketlake.sources import schemas


@pytest.fixture(scope="module")
def dossier(spark, tables):
    said = [
        (1, 102, 21, "aiuto", 0, march(19, 10)),
        (2, 102, 11, "nota", 1, None),
        (3, 102, 11, "fatto", 0, march(19, 9)),
        (3, 102, 11, "fatto", 0, march(19, 9)),
        (4, 102, 77, "chi sono?", 0, march(20)),
        (5, 999, 21, "perso", 0, march(20)),
    ]
    log = [
        (1, 102, 11, "status", None, "aperto", march(19, 12)),
        (2, 102, 1, "assign", None, "Rita", None),
        (2, 102, 1, "assign", None, "Rita", None),
        (3, 103, 77, "status", "aperto", "chiuso", march(20)),
    ]
    return ticket_dossier(
        tables.with_(comments=spark.createDataFrame(said, schemas.COMMENTS), status_history=spark.createDataFrame(log, schemas.STATUS_HISTORY))
    )


def test_rows_of_each_ticket_once_and_in_order(dossier):
    found = {r.ticket_id: r for r in dossier.collect()}
    assert len(found) == 8
    # Rows without a time come first; a row by an unknown person is left out.
    assert [tuple(c) for c in found[102].comments] == [
        (2, 11, "Rita", "operatore", "nota", 1, None),
        (3, 11, "Rita", "operatore", "fatto", 0, march(19, 9)),
        (1, 21, "Mina", "utente", "aiuto", 0, march(19, 10)),
    ]
    assert [tuple(h) for h in found[102].history] == [
        (2, "assign", None, "Rita", "Rita", "Capo", None),
        (1, "status", None, "aperto", " → aperto", "Rita", march(19, 12)),
    ]
    assert (found[103].comments, found[103].history, found[103].rating.score) == ([], [], 2)


def test_texts_are_not_moved_to_find_copies(dossier):
    plan = dossier._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ticket_id" in plan and "hashpartitioning(id" not in plan
