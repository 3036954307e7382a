"""Status, flag, restart, host, session and ingest jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from fleetlens.plans import flags, history, hosts, probes, restarts, security, status

CASES = [
    (status.pool_status_load, status.POOL_STATUS_LOAD_SQL),
    (status.active_summary, status.ACTIVE_SUMMARY_SQL),
    (status.saturation_score, status.SATURATION_SCORE_SQL),
    (status.status_parse_failures, status.STATUS_PARSE_FAILURES_SQL),
    (status.pool_utilization_daily, status.POOL_UTILIZATION_DAILY_SQL),
    (status.last_status_per_node, status.LAST_STATUS_PER_NODE_SQL),
    (flags.deploy_episodes, flags.DEPLOY_EPISODES_SQL),
    (flags.deploy_suppressed_rounds, flags.DEPLOY_SUPPRESSED_ROUNDS_SQL),
    (flags.flag_gated_decisions, flags.FLAG_GATED_DECISIONS_SQL),
    (flags.flag_state_load, flags.FLAG_STATE_LOAD_SQL),
    (restarts.watchdog_decisions, restarts.WATCHDOG_DECISIONS_SQL),
    (restarts.restart_outcomes, restarts.RESTART_OUTCOMES_SQL),
    (restarts.restart_rate_daily, restarts.RESTART_RATE_DAILY_SQL),
    (restarts.restart_verification, restarts.RESTART_VERIFICATION_SQL),
    (restarts.recipient_list, restarts.RECIPIENT_LIST_SQL),
    (restarts.policy_check, restarts.POLICY_CHECK_SQL),
    (hosts.process_listing_parse, hosts.PROCESS_LISTING_PARSE_SQL),
    (hosts.missing_processes, hosts.MISSING_PROCESSES_SQL),
    (hosts.process_counts, hosts.PROCESS_COUNTS_SQL),
    (hosts.first_matches_per_listing, hosts.FIRST_MATCHES_PER_LISTING_SQL),
    (hosts.listening_ports, hosts.LISTENING_PORTS_SQL),
    (hosts.stuck_sessions, hosts.STUCK_SESSIONS_SQL),
    (hosts.session_state_counts, hosts.SESSION_STATE_COUNTS_SQL),
    (hosts.stuck_session_episodes, hosts.STUCK_SESSION_EPISODES_SQL),
    (hosts.ingest_pulse, hosts.INGEST_PULSE_SQL),
    (hosts.ingest_counts_5min, hosts.INGEST_COUNTS_5MIN_SQL),
    (hosts.ingest_gaps, hosts.INGEST_GAPS_SQL),
    (hosts.ingest_baseline, hosts.INGEST_BASELINE_SQL),
    (flags.deploy_impact, flags.DEPLOY_IMPACT_SQL),
    (probes.host_incidents, probes.HOST_INCIDENTS_SQL),
    (restarts.restart_audit, restarts.RESTART_AUDIT_SQL),
    (security.breach_suspects, security.BREACH_SUSPECTS_SQL),
    (history.error_catalogue, history.ERROR_CATALOGUE_SQL),
    (history.latency_drift, history.LATENCY_DRIFT_SQL),
    (history.policy_replay, history.POLICY_REPLAY_SQL),
    (history.restart_effect, history.RESTART_EFFECT_SQL),
    (history.silent_restarts, history.SILENT_RESTARTS_SQL),
]
IDS = [f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_expected_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
