-- uses: stage_summary_workbooks
SELECT row_number() OVER (ORDER BY source_system, practitioner, period) AS position,
       * EXCLUDE (workbook_no, row_no)
FROM stage_summary_workbooks
