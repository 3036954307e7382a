"""Auth-log jobs against their expected-result SQL, plus hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, duck
from fleetlens.operators import security as sec
from fleetlens.plans import security as plan
from fleetlens.schemas import AUTH_LOG, BANS

CASES = [
    (plan.auth_log_load, plan.AUTH_LOG_LOAD_SQL),
    (plan.failed_login_counts, plan.FAILED_LOGIN_COUNTS_SQL),
    (plan.ban_report, plan.BAN_REPORT_SQL),
    (plan.bastion_offenders, plan.BASTION_OFFENDERS_SQL),
    (plan.ban_gaps, plan.BAN_GAPS_SQL),
    (plan.attacker_profile, plan.ATTACKER_PROFILE_SQL),
    (plan.attacked_user_names, plan.ATTACKED_USER_NAMES_SQL),
    (plan.bastion_daily_summary, plan.BASTION_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def _line(day: str, hms: str, ip: str, user: str = "root", invalid: bool = False) -> str:
    who = f"invalid user {user}" if invalid else user
    return f"May {day} {hms} bastion sshd[1]: Failed password for {who} from {ip} port 22 ssh2"


def test_limit_padding_and_exact_ban_match(spark):
    # Made-up auth lines and firewall rules for the test.
    rows = ([("b1", _line(" 3", f"10:0{i}:00", "1.2.3.4")) for i in range(9)]
            + [("b1", _line("03", f"10:1{i}:00", "11.2.3.4", "x", True)) for i in range(9)]
            + [("b2", _line(" 3", f"10:2{i}:00", "5.5.5.5")) for i in range(8)]
            + [("b1", "May  3 10:30:00 bastion sshd[1]: Failed password for root from 9.9.9.9 port 1 ssh1")])
    auth = spark.createDataFrame(rows, AUTH_LOG)
    bans = spark.createDataFrame([("11.2.3.4", "-A INPUT -s 11.2.3.4 -j DROP", None)], BANS)
    failed = sec.failed_logins(auth, 2026)
    out = {r.ip: r for r in sec.ban_report(failed, bans, dt.datetime(2026, 5, 3, 11, 5)).collect()}
    assert set(out) == {"1.2.3.4", "11.2.3.4"}
    assert out["1.2.3.4"].new_ban and not out["11.2.3.4"].new_ban
    assert out["1.2.3.4"].hour_start == dt.datetime(2026, 5, 3, 10, 0)
    # 11:15 scans hour 11, where nothing happened.
    assert sec.ban_report(failed, bans, dt.datetime(2026, 5, 3, 11, 15)).count() == 0
    users = {r.user for r in failed.where("invalid_user").collect()}
    assert users == {"x"}
