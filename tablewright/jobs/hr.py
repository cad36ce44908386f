"""HR joins: employees, departments and salary history.

Eight join reports show each join type on the same data: employees with an
existing department (inner), all employees with their department name (left),
employees whose department is missing or unknown and departments without
employees (anti joins), employees with department and every salary record
(three tables), employees without salary, each employee's direct manager
(self join) and the mean salary per department name (aggregate over the join,
keeping the NULL group). Further reports give each employee's current salary,
headcount and payroll per department, also month by month, the top of each
management chain and each employee's salary changes over time.

The departments table is a small fixed lookup and is broadcast once its row
bound is checked; the other joins are left to Catalyst and AQE.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.operators.aggregates import mean_rounded
from tablewright.operators.hierarchy import subtree_totals
from tablewright.operators.joins import chain_tops, childless, orphans, parent_lookup, small_side
from tablewright.operators.windows import ordered_within_groups
from tablewright.sources.files import read_csv, read_csv_table, read_parquet, write_outputs

# Declared schemas of the three inputs.
EMPLOYEES_SCHEMA = "employee_id BIGINT, employee_name STRING, department_id BIGINT, manager_id BIGINT, hire_date DATE"
DEPARTMENTS_SCHEMA = "department_id BIGINT, department_name STRING"
SALARIES_SCHEMA = "employee_id BIGINT, salary BIGINT, effective_date DATE"
TABLES = {"employees": EMPLOYEES_SCHEMA, "departments": DEPARTMENTS_SCHEMA, "salaries": SALARIES_SCHEMA}


def load_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read employees, departments and salaries with declared schemas and register them as views."""
    out = []
    for name, schema in TABLES.items():
        df = read_parquet(spark, f"{tables_dir}/{name}.parquet", schema)
        df.createOrReplaceTempView(name)
        out.append(df)
    return out[0], out[1], out[2]


def _departments(departments: DataFrame) -> DataFrame:
    return small_side(departments)


def employees_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department_id matches a department (NULL never matches)."""
    return employees.join(_departments(departments), "department_id", "inner").select(
        "employee_id", "employee_name", "department_id", "department_name")


def employees_all_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee, with the department name where one matches."""
    return employees.join(_departments(departments), "department_id", "left").select(
        "employee_id", "employee_name", "department_id", "department_name")


def employees_without_valid_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department_id is NULL or names no department."""
    return orphans(employees, _departments(departments), "department_id", "department_id",
                   {"department_name": "string"}).select(
        "employee_id", "employee_name", "department_id", "department_name")


def departments_without_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments that no employee belongs to (told apart by id)."""
    return childless(departments, employees, "department_id", "department_id",
                     {"employee_id": "bigint", "employee_name": "string"}).select(
        "department_id", "department_name", "employee_id", "employee_name")


def employee_department_salary(employees: DataFrame, departments: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every employee with department name and one row per salary record (or one NULL row)."""
    named = employees_all_departments(employees, departments)
    return named.join(salaries, "employee_id", "left").select(
        "employee_id", "employee_name", "department_name", "salary", "effective_date")


def employees_without_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employees with no salary record."""
    return childless(employees, salaries, "employee_id", "employee_id", {"salary": "bigint"}).select(
        "employee_id", "employee_name", "salary")


def manager_lookup(employees: DataFrame) -> DataFrame:
    """Each employee with their direct manager's name (NULL for tops and unknown managers)."""
    return parent_lookup(employees, "employee_id", "manager_id", {"employee_name": "manager_name"}).select(
        "employee_id", "employee_name", "manager_id", "manager_name")


def avg_salary_by_department(employees: DataFrame, departments: DataFrame, salaries: DataFrame) -> DataFrame:
    """Joined rows and mean salary per department name, the unmatched rows forming a NULL group."""
    joined = employee_department_salary(employees, departments, salaries)
    return (joined.groupBy("department_name").agg(
        F.count("employee_id").alias("total_employees"),
        mean_rounded("salary").alias("avg_salary"),
    ).orderBy(F.col("avg_salary").desc_nulls_last(), F.col("department_name").asc_nulls_last()))


def current_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each known employee's latest salary record; the largest salary wins a tie on the date.

    A single aggregate (max over ``(effective_date, salary)``), so an employee
    with many records is combined map-side.
    """
    known = salaries.join(employees.select("employee_id"), "employee_id", "left_semi")
    latest = known.groupBy("employee_id").agg(F.max(F.struct("effective_date", "salary")).alias("_m"))
    return latest.select("employee_id", F.col("_m.salary").alias("salary"),
                         F.col("_m.effective_date").alias("effective_date"))


def salary_changes(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each known employee's distinct salary records in date order with the change from the previous one.

    Records are ordered by ``(effective_date, salary)``; the sequence is computed
    per employee in yearly chunks, so an employee with a long history is not
    one window partition.
    """
    known = salaries.join(employees.select("employee_id"), "employee_id", "left_semi").dropDuplicates()
    chunked = known.withColumn("_year", F.year("effective_date"))
    out = ordered_within_groups(chunked, ["employee_id"], "_year", ["effective_date", "salary"],
                                previous={"previous_salary": "salary"})
    return out.select("employee_id", "effective_date", "salary", "previous_salary",
                      (F.col("salary") - F.col("previous_salary")).alias("salary_change"))


def department_payroll(employees: DataFrame, departments: DataFrame, salaries: DataFrame) -> DataFrame:
    """Headcount, paid employees, payroll and mean current salary per department (empty ones included)."""
    current = current_salary(employees, salaries)
    staffed = (employees.where(F.col("department_id").isNotNull())
               .join(current, "employee_id", "left")
               .groupBy("department_id").agg(
                   F.count(F.lit(1)).alias("headcount"),
                   F.count("salary").alias("paid"),
                   F.sum("salary").alias("payroll")))
    out = _departments(departments).join(staffed, "department_id", "left")
    return out.select(
        "department_id", "department_name",
        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"),
        F.coalesce("payroll", F.lit(0)).cast("bigint").alias("payroll"),
        F.when(F.col("paid") > 0, F.col("payroll") / F.col("paid")).alias("avg_salary"))


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Top of each employee's management chain, the number of levels and whether the chain is broken."""
    return chain_tops(employees, "employee_id", "manager_id")


def manager_rollup(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Everyone who works under each manager, directly or through others, and their current payroll."""
    paid = employees.join(current_salary(employees, salaries).select("employee_id", "salary"), "employee_id", "left")
    below = subtree_totals(paid, "employee_id", "manager_id", "salary")
    return below.join(employees.select("employee_id", "employee_name"), "employee_id").select(
        "employee_id", "employee_name", F.col("direct").alias("direct_reports"), F.col("below").alias("all_reports"),
        F.col("depth").alias("levels"), F.col("total").alias("payroll"))


def payroll_by_month(employees: DataFrame, departments: DataFrame, salaries: DataFrame) -> DataFrame:
    """Paid employees and payroll of every department at the end of every month, from the first to the last salary date.

    Each employee's last salary of a month becomes a change against the one
    before; changes are added up per department and month and then summed over
    time, so no row per employee and month is ever made. Salaries without a
    date never come into force.
    """
    dated = salaries.where(F.col("effective_date").isNotNull()).withColumn("month", month_start("effective_date"))
    span = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span.first is None:
        return departments.select(F.lit(None).cast("date").alias("month"), "*", F.lit(0).cast("bigint").alias("paid"),
                                  F.lit(0).cast("bigint").alias("payroll")).where("false")
    last = dated.groupBy("employee_id", "month").agg(F.max(F.struct("effective_date", "salary"))["salary"].alias("salary"))
    before = F.lag("salary").over(Window.partitionBy("employee_id").orderBy("month"))
    changes = last.select(
        "employee_id", "month", (F.coalesce("salary", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("payroll"),
        (F.col("salary").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("paid"))
    per_month = (employees.where("department_id IS NOT NULL").select("employee_id", "department_id")
                 .join(changes, "employee_id").groupBy("department_id", "month")
                 .agg(F.sum("paid").alias("paid"), F.sum("payroll").alias("payroll")))
    months = F.explode(F.sequence(F.lit(span.first), F.lit(span.last), F.expr("INTERVAL 1 MONTH")))
    so_far = Window.partitionBy("department_id").orderBy("month")
    totals = (departments.select("department_id").distinct().withColumn("month", months)
              .join(per_month, ["department_id", "month"], "left")
              .select("department_id", "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c)
                                                  for c in ("paid", "payroll")]))
    return (totals.withColumnRenamed("department_id", "_id")
            .join(_departments(departments), F.col("_id").eqNullSafe(F.col("department_id")))
            .select("month", "department_id", "department_name", "paid", "payroll"))


# Output name -> builder over (employees, departments, salaries) for the eight join outputs.
REPORTS = {
    "inner_join_employees_departments": lambda e, d, s: employees_with_department(e, d),
    "left_join_all_employees": lambda e, d, s: employees_all_departments(e, d),
    "employees_without_valid_department": lambda e, d, s: employees_without_valid_department(e, d),
    "departments_without_employees": lambda e, d, s: departments_without_employees(e, d),
    "employees_departments_salaries": employee_department_salary,
    "employees_without_salary": lambda e, d, s: employees_without_salary(e, s),
    "employees_with_manager": lambda e, d, s: manager_lookup(e),
    "avg_salary_by_department": avg_salary_by_department,
}


def _write_reports(tables: tuple[DataFrame, DataFrame, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the eight reports as CSV from tables that are read once; returns what is read back of each."""
    tables = [t.persist(StorageLevel.MEMORY_AND_DISK) for t in tables]
    try:
        reports = {name: build(*tables) for name, build in REPORTS.items()}
        written = write_outputs(reports, out_dir)
        return {name: read_csv(df.sparkSession, written[name], df.schema) for name, df in reports.items()}
    finally:
        for t in tables:
            t.unpersist()


def run_join_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Entry point: read the three tables once and write the eight join reports as CSV folders."""
    return {name: f"{out_dir.rstrip('/')}/{name}" for name in _write_reports(load_tables(spark, tables_dir), out_dir)}


def run_reports_from_exports(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Entry point: load ``employees.csv``, ``departments.csv`` and ``salaries.csv`` as tables and write all reports.

    Returns output and rows, counted in the written copies. A report without
    rows is written too; a second run replaces the reports of the first.
    """
    tables = tuple(read_csv_table(spark, f"{exports_dir.rstrip('/')}/{name}.csv", name, schema)
                   for name, schema in TABLES.items())
    rows = [(name, written.count()) for name, written in _write_reports(tables, out_dir).items()]
    return spark.createDataFrame(rows, "output STRING, rows BIGINT")


def payroll_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll_by_month(*load_tables(spark, tables_dir))


PAYROLL_BY_MONTH_SQL = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(effective_date)), max(effective_date), INTERVAL 1 MONTH))::DATE AS month
    FROM salaries
), in_force AS (
    SELECT month, employee_id, salary FROM months JOIN salaries ON effective_date < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, employee_id ORDER BY effective_date DESC, salary DESC NULLS LAST) = 1
), paid AS (
    SELECT month, department_id, count(salary) AS paid, sum(salary) AS payroll
    FROM in_force JOIN employees USING (employee_id) GROUP BY ALL
)
SELECT m.month, d.department_id, d.department_name, coalesce(p.paid, 0)::BIGINT AS paid, coalesce(p.payroll, 0)::BIGINT AS payroll
FROM departments d CROSS JOIN months m LEFT JOIN paid p ON p.month = m.month AND p.department_id = d.department_id
"""


def manager_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, s = load_tables(spark, tables_dir)
    return manager_rollup(e, s)


MANAGER_ROLLUP_SQL = """
WITH RECURSIVE latest AS (
    SELECT employee_id, max(salary) AS salary FROM salaries s
    WHERE effective_date = (SELECT max(effective_date) FROM salaries t WHERE t.employee_id = s.employee_id) GROUP BY 1
), link AS (SELECT e.employee_id, m.employee_id AS manager_id FROM employees e JOIN employees m ON e.manager_id = m.employee_id),
chain AS (
    SELECT employee_id, manager_id, 1 AS steps FROM link
    UNION ALL SELECT c.employee_id, l.manager_id, steps + 1 FROM chain c JOIN link l ON c.manager_id = l.employee_id
)
SELECT m.employee_id, m.employee_name, count(*) FILTER (WHERE steps = 1) AS direct_reports, count(*) AS all_reports,
       max(steps) AS levels, coalesce(sum(salary), 0)::BIGINT AS payroll
FROM chain c JOIN employees m ON m.employee_id = c.manager_id LEFT JOIN latest ON latest.employee_id = c.employee_id
GROUP BY m.employee_id, m.employee_name
"""


def employees_with_department_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d, _ = load_tables(spark, tables_dir)
    return employees_with_department(e, d)


def employees_all_departments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d, _ = load_tables(spark, tables_dir)
    return employees_all_departments(e, d)


def employees_without_valid_department_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d, _ = load_tables(spark, tables_dir)
    return employees_without_valid_department(e, d)


def departments_without_employees_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, d, _ = load_tables(spark, tables_dir)
    return departments_without_employees(e, d)


def employee_department_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_department_salary(*load_tables(spark, tables_dir))


def employees_without_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, s = load_tables(spark, tables_dir)
    return employees_without_salary(e, s)


def manager_lookup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, _ = load_tables(spark, tables_dir)
    return manager_lookup(e)


def avg_salary_by_department_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_salary_by_department(*load_tables(spark, tables_dir))


def current_salary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, s = load_tables(spark, tables_dir)
    return current_salary(e, s)


def salary_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, s = load_tables(spark, tables_dir)
    return salary_changes(e, s)


def department_payroll_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_payroll(*load_tables(spark, tables_dir))


def reporting_chain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, _ = load_tables(spark, tables_dir)
    return reporting_chain(e)


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

EMPLOYEES_WITH_DEPARTMENT_SQL = """
SELECT e.employee_id, e.employee_name, e.department_id, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
"""

EMPLOYEES_ALL_DEPARTMENTS_SQL = """
SELECT e.employee_id, e.employee_name, e.department_id, d.department_name
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
"""

EMPLOYEES_WITHOUT_VALID_DEPARTMENT_SQL = """
SELECT e.employee_id, e.employee_name, e.department_id, d.department_name
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
WHERE d.department_id IS NULL
"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = """
SELECT d.department_id, d.department_name, NULL::BIGINT AS employee_id, NULL::VARCHAR AS employee_name
FROM departments d WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.department_id = d.department_id)
"""

EMPLOYEE_DEPARTMENT_SALARY_SQL = """
SELECT e.employee_id, e.employee_name, d.department_name, s.salary, s.effective_date
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
LEFT JOIN salaries s ON e.employee_id = s.employee_id
"""

EMPLOYEES_WITHOUT_SALARY_SQL = """
SELECT e.employee_id, e.employee_name, NULL::BIGINT AS salary
FROM employees e WHERE NOT EXISTS (SELECT 1 FROM salaries s WHERE s.employee_id = e.employee_id)
"""

MANAGER_LOOKUP_SQL = """
SELECT e.employee_id, e.employee_name, e.manager_id, m.employee_name AS manager_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id
"""

AVG_SALARY_BY_DEPARTMENT_SQL = f"""
WITH j AS ({EMPLOYEE_DEPARTMENT_SALARY_SQL})
SELECT department_name, count(employee_id)::BIGINT AS total_employees,
       CASE WHEN count(salary) > 0 THEN ((200 * sum(salary) + count(salary)) // (2 * count(salary)))::DOUBLE / 100
       END AS avg_salary
FROM j GROUP BY department_name ORDER BY avg_salary DESC NULLS LAST
"""

CURRENT_SALARY_SQL = """
SELECT s.employee_id, arg_max(s.salary, (s.effective_date, s.salary)) AS salary, max(s.effective_date) AS effective_date
FROM salaries s SEMI JOIN employees e ON s.employee_id = e.employee_id
GROUP BY s.employee_id
"""

DEPARTMENT_PAYROLL_SQL = f"""
WITH c AS ({CURRENT_SALARY_SQL}),
x AS (SELECT e.department_id, count(*) AS headcount, count(c.salary) AS paid, sum(c.salary) AS payroll
      FROM employees e LEFT JOIN c ON e.employee_id = c.employee_id
      WHERE e.department_id IS NOT NULL GROUP BY 1)
SELECT d.department_id, d.department_name, coalesce(x.headcount, 0)::BIGINT AS headcount,
       coalesce(x.paid, 0)::BIGINT AS paid, coalesce(x.payroll, 0)::BIGINT AS payroll,
       CASE WHEN x.paid > 0 THEN x.payroll::DOUBLE / x.paid END AS avg_salary
FROM departments d LEFT JOIN x ON d.department_id = x.department_id
"""

SALARY_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT s.* FROM salaries s SEMI JOIN employees e ON s.employee_id = e.employee_id)
SELECT employee_id, effective_date, salary, lag(salary) OVER w AS previous_salary,
       salary - lag(salary) OVER w AS salary_change
FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, salary)
"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(start_id, cur, levels, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM employees
  UNION ALL
  SELECT w.start_id, m.employee_id, w.levels + 1, list_append(w.path, m.employee_id)
  FROM walk w JOIN employees e ON e.employee_id = w.cur JOIN employees m ON m.employee_id = e.manager_id
  WHERE NOT list_contains(w.path, m.employee_id)),
last AS (SELECT start_id, arg_max(cur, levels) AS top_id, max(levels) AS levels FROM walk GROUP BY 1)
SELECT l.start_id AS employee_id, l.top_id, l.levels::INT AS levels, t.manager_id IS NOT NULL AS broken
FROM last l JOIN employees t ON t.employee_id = l.top_id
"""
