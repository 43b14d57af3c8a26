-- One message per feed line, the line unchanged.
SELECT line AS value FROM csv_lines
