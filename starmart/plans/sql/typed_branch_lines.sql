-- The branch system's text as typed order lines.
SELECT * FROM typed_branch_lines
