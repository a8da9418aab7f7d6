-- uses: busy_hours
SELECT * FROM busy_hours
