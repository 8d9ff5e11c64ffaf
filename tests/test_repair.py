"""Write-back of repaired forms and the state read from the attempt log.  Tickets and answers are made up."""

from datetime import datetime

from ticketlens.operators import repair
from ticketlens.plans import reports

PAYLOADS = "region_schema string, ticket_id string, ticket_name string, updated_extra_fields map<string,string>"


def test_ledger_shows_success_failure_and_dry_run(spark, tmp_path):
    rows = [("hk", t, "RACE MEN", {"gender": "Male"}) for t in ("good", "refused", "broken")]
    payloads = spark.createDataFrame(rows, PAYLOADS)

    def transport(ticket_id, body):
        if ticket_id == "broken":
            raise OSError("no connection")
        return (200, "ok", None) if ticket_id == "good" and '"gender":"Male"' in body else (422, "no", "refused")

    log = str(tmp_path / "attempts")
    first = "2024-05-01 00:00:00"
    stored = repair.log_attempts(repair.repair_writeback(payloads, first, transport, dry_run=False), log)
    later = repair.next_attempt_time(stored)
    assert later == "2024-05-01 00:00:01"

    twice = spark.createDataFrame([("hk", "good", "RACE MEN", {}), ("sg", "good", "RACE MEN", {}),
                                   ("hk", "new", "RACE MEN", None)], PAYLOADS)
    stored = repair.log_attempts(repair.repair_writeback(twice, later), log)
    found = {r.ticket_id: (r.update_status, r.response_status, r.error_message, r.attempts, r.last_success_at)
             for r in repair.repair_ledger(stored).collect()}
    assert found == {
        "good": ("dry_run", None, None, 3, datetime(2024, 5, 1)),
        "refused": ("failed", 422, "refused", 1, None),
        "broken": ("failed", None, "no connection", 1, None),
        "new": ("dry_run", None, None, 1, None),
    }


def test_reports_on_genders_leave_other_answers_behind(spark, small, capsys):
    for report in (reports.gender_repair_candidates, reports.repair_summary):
        report(spark, small).explain("extended")
        assert "map_filter(extraFields" in capsys.readouterr().out
