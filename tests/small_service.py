"""A small service for tests whose results are worked out by hand.

People, tickets and requests are made up for the tests: an admin (1), two
agents (11 and one whose id needs all 64 bits), two requesters (21, 22).
"""

import datetime as dt

from ticketlake.sources import schemas
from ticketlake.sources.tables import Tables

BIG = 2**53 + 1


def march(day, hour=9, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def command(cmd_id, action, ticket_id, actor_id=1, channel="admin", **payload):
    row = dict.fromkeys(schemas.COMMANDS.names)
    at = march(21, 8, cmd_id % 60)
    row |= dict(cmd_id=cmd_id, ts=at, received_at=at, actor_id=actor_id, action=action, ticket_id=ticket_id)
    return tuple((row | {"channel": channel} | payload).values())


def small_tables(spark):
    users = [
        (1, "capo@ditta.it", "h", "Capo", "admin", march(1)),
        (11, "rita@ditta.it", "h", "Rita", "operatore", march(1)),
        (BIG, "ugo@ditta.it", "h", "Ugo", "operatore", march(1)),
        (21, "mina@posta.it", "h", "Mina", "utente", march(1)),
        (22, "pino@posta.it", "h", "Pino", "utente", march(1)),
    ]
    tickets = [
        (101, 21, "a", "d", "altro", "aperto", "media", None, march(20, 8), march(20, 8)),
        (102, 21, "b", "d", "tecnico", "in_corso", "bassa", 11, march(19), march(19)),
        (103, 22, "c", "d", "tecnico", "chiuso", "alta", 11, march(18, 11), march(19)),
        (104, 22, "e", "d", "account", "risolto", "urgente", BIG, march(18, 12), march(19)),
        (105, 21, "f", "d", "account", "aperto", "urgente", None, march(14), march(14)),
        (106, 22, "g", "d", "altro", "in_corso", "alta", BIG, march(14, 10), march(15)),
        (107, 21, "h", "d", "tecnico", "in_corso", "media", BIG, march(13, 23, 59), march(14)),
        (108, 22, "i", "d", "fatturazione", "aperto", "alta", BIG, march(1), march(1)),
    ]
    return Tables(
        users=spark.createDataFrame(users, schemas.USERS),
        tickets=spark.createDataFrame(tickets, schemas.TICKETS),
        comments=spark.createDataFrame([], schemas.COMMENTS),
        status_history=spark.createDataFrame([], schemas.STATUS_HISTORY),
        ratings=spark.createDataFrame([(1, 103, 22, 2, None, march(19))], schemas.RATINGS),
    )
