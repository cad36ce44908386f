"""HR join reports against expected-result SQL, plus anti-join laws and hierarchy walks."""

from __future__ import annotations

import os

import pytest

from tablewright.jobs import hr
from tablewright.sources.files import write_csv
from tests.conftest import assert_matches_sql

CASES = [
    (hr.employees_with_department_query, hr.EMPLOYEES_WITH_DEPARTMENT_SQL),
    (hr.employees_all_departments_query, hr.EMPLOYEES_ALL_DEPARTMENTS_SQL),
    (hr.employees_without_valid_department_query, hr.EMPLOYEES_WITHOUT_VALID_DEPARTMENT_SQL),
    (hr.departments_without_employees_query, hr.DEPARTMENTS_WITHOUT_EMPLOYEES_SQL),
    (hr.employee_department_salary_query, hr.EMPLOYEE_DEPARTMENT_SALARY_SQL),
    (hr.employees_without_salary_query, hr.EMPLOYEES_WITHOUT_SALARY_SQL),
    (hr.manager_lookup_query, hr.MANAGER_LOOKUP_SQL),
    (hr.avg_salary_by_department_query, hr.AVG_SALARY_BY_DEPARTMENT_SQL),
    (hr.current_salary_query, hr.CURRENT_SALARY_SQL),
    (hr.department_payroll_query, hr.DEPARTMENT_PAYROLL_SQL),
    (hr.reporting_chain_query, hr.REPORTING_CHAIN_SQL),
    (hr.salary_changes_query, hr.SALARY_CHANGES_SQL),
    (hr.manager_rollup_query, hr.MANAGER_ROLLUP_SQL),
    (hr.payroll_by_month_query, hr.PAYROLL_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hr_report_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hr_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_anti_join_results_are_not_empty_and_partition_employees(spark, sf001):
    e, d, s = hr.load_tables(spark, sf001)
    bad = hr.employees_without_valid_department(e, d)
    good = hr.employees_with_department(e, d)
    assert bad.count() > 0 and hr.departments_without_employees(e, d).count() > 0
    assert bad.count() + good.count() == e.count()
    assert hr.employees_without_salary(e, s).count() > 0


def test_reporting_chain_handles_roots_dangling_links_and_cycles(spark):
    rows = [  # made-up hierarchy: 1 top, 2-3 under it, 4 points to a missing manager, 5<->6 loop
        (1, "a", None, None), (2, "b", None, 1), (3, "c", None, 2),
        (4, "d", None, 99), (5, "e", None, 6), (6, "f", None, 5), (7, "g", None, 5),
    ]
    df = spark.createDataFrame(rows, "employee_id BIGINT, employee_name STRING, department_id BIGINT, manager_id BIGINT")
    got = {r.employee_id: (r.top_id, r.levels, r.broken) for r in hr.reporting_chain(df).collect()}
    assert got[1] == (1, 0, False)
    assert got[3] == (1, 2, False)
    assert got[4] == (4, 0, True)
    assert got[5] == (None, None, True) and got[6] == (None, None, True) and got[7] == (None, None, True)


def test_run_join_reports_writes_eight_outputs(spark, sf0001, scratch):
    written = hr.run_join_reports(spark, sf0001, scratch)
    assert sorted(written) == sorted(hr.REPORTS)
    assert all(os.path.isdir(p) for p in written.values())


def test_payroll_of_the_last_month_is_the_present_payroll(spark, sf001):
    tables = hr.load_tables(spark, sf001)
    months = hr.payroll_by_month(*tables)
    last = months.agg({"month": "max"}).first()[0]
    got = months.where(months.month == last).select("department_id", "paid", "payroll").collect()
    assert sorted(got) == sorted(hr.department_payroll(*tables).select("department_id", "paid", "payroll").collect())


def test_no_salaries_give_no_months(spark, sf0001):
    e, d, s = hr.load_tables(spark, sf0001)
    assert hr.payroll_by_month(e, d, s.where("false")).isEmpty()


def test_reports_from_exports_list_empty_reports_and_can_run_again(spark, scratch):
    rows = {"employees": [(1, 'Ann "A", B', 1, None, None)], "departments": [(1, "Sales")],  # made-up staff
            "salaries": [(1, 10, None)]}
    for name, schema in hr.TABLES.items():
        write_csv(spark.createDataFrame(rows[name], schema), f"{scratch}/in/{name}.csv")
    for _ in range(2):
        listed = {r.output: r.rows for r in hr.run_reports_from_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
        assert len(listed) == 8 and listed["employees_without_salary"] == 0
        assert listed["inner_join_employees_departments"] == listed["employees_with_manager"] == 1
    assert spark.table("employees").first().employee_name == 'Ann "A", B'
