"""DuckDB reference SQL for the animal name queries."""

_CLEAN_NAME = "regexp_replace(animalname, '[^A-Za-z0-9]', '', 'g')"

ANIMAL_CSV_REWRITE = (
    f"SELECT * REPLACE (nullif({_CLEAN_NAME}, '') AS animalname) FROM animals"
)

ANIMAL_NAME_COLLISIONS = f"""
SELECT {_CLEAN_NAME} AS clean_name, count(*) AS row_count, count(DISTINCT animalname) AS spellings,
       count(DISTINCT class_type) AS classes
FROM animals WHERE animalname IS NOT NULL GROUP BY clean_name HAVING count(*) > 1
"""
