SELECT * FROM insurer_expense_report
