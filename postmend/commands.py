"""Re-post payments or replay request files against the real services.

    python -m postmend.commands repost --payments /data/payment.parquet --rules /data/rules.parquet \\
        --ledger /data/ledger --run /data/runs/2025-06-01 --initiation-ip 192.0.2.1 \\
        --post-url https://... --decrypt-url https://... --user batch
    python -m postmend.commands replay --ledger /data/ledger --run /data/replays/7 \\
        --post-url https://... --user batch /data/requests/a.txt /data/requests/b.txt

The password is read from the environment variable POSTMEND_PASSWORD.  A run that was
stopped goes on when the same command is given again.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postmend.config import RequestSettings
from postmend.operators.decryption import http_decryption_service
from postmend.operators.delivery import Ledger, http_payment_service
from postmend.plans.configured import run_selection_sql
from postmend.plans.replay import replay_files
from postmend.plans.repost import StagedRun, preview
from postmend.plans.settle import repost_and_settle
from postmend.session import local_session


def _ask(run: StagedRun) -> bool:
    preview(run).show(truncate=False)
    return input("Send these requests? [y/N] ").strip().lower() == "y"


def _arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postmend.commands", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    repost = commands.add_parser("repost", help="stage, approve and send failed payments, then write the next snapshot")
    repost.add_argument("--payments", required=True, help="the current payment snapshot, Parquet")
    repost.add_argument("--rules", required=True, help="the rule table, Parquet")
    repost.add_argument("--query", help="a file with SQL that selects the payments, instead of the built-in selection")
    repost.add_argument("--decrypt-url", required=True)
    repost.add_argument("--initiation-ip", required=True, help="the address that requests name as their origin")
    repost.add_argument("--yes", action="store_true", help="send without asking")
    replay = commands.add_parser("replay", help="send the requests of files on disk")
    replay.add_argument("files", nargs="+")
    for command in (repost, replay):
        command.add_argument("--ledger", required=True, help="folder of the delivery ledger")
        command.add_argument("--run", required=True, help="folder for the outputs of this run")
        command.add_argument("--post-url", required=True)
        command.add_argument("--user", required=True)
        command.add_argument("--calls", type=int, default=8, help="concurrent calls to a service")
    return parser


def main(argv: list[str] | None = None, payment_service: Callable = http_payment_service,
         decryption_service: Callable = http_decryption_service) -> DataFrame:
    """Run the command in ``argv`` and show its outcome, which is returned.

    The two functions build the services from an address, a user and a password.
    """
    args = _arguments().parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    password = os.environ.get("POSTMEND_PASSWORD", "")
    post = payment_service(args.post_url, args.user, password, max_concurrent_calls=args.calls)
    ledger = Ledger(spark, args.ledger)
    if args.command == "replay":
        # The run folder names the run, so giving the command again sends only what is missing.
        outcome = replay_files(spark, args.files, post, ledger, args.run, run_id=f"replay-{args.run}")
    else:
        payments, rules = spark.read.parquet(args.payments), spark.read.parquet(args.rules)
        selected = None
        if args.query:
            with open(args.query, encoding="utf-8") as text:
                selected = run_selection_sql(payments, rules, text.read())
        outcome = repost_and_settle(
            payments, rules, decryption_service(args.decrypt_url, args.user, password, partitions=args.calls), post, args.run, ledger,
            RequestSettings(as_of=datetime.now(timezone.utc), initiation_ip=args.initiation_ip),
            approve=(lambda run: True) if args.yes else _ask, selected=selected)
    outcome.show(truncate=False)
    return outcome


if __name__ == "__main__":
    main()
    sys.exit(0)
