WITH RECURSIVE roster AS (
    SELECT DISTINCT md5('demo-salt|student|' || student_id) AS student_key, district_id, birth_date,
        if(regexp_matches(local_student_number, '[^\pZ\t-\r\x85]'), local_student_number, NULL)
            AS local_number,
        if(regexp_matches(first_name, '[^\pZ\t-\r\x85]'), lower(first_name), NULL) AS given,
        if(regexp_matches(last_name, '[^\pZ\t-\r\x85]'), lower(last_name), NULL) AS surname
    FROM staged_students WHERE regexp_matches(student_id, '[^\pZ\t-\r\x85]')
), links(here, there) AS (
    SELECT a.student_key, b.student_key FROM roster a JOIN roster b USING (district_id, local_number)
    UNION
    SELECT a.student_key, b.student_key FROM roster a JOIN roster b USING (birth_date, given, surname)
), reached(student_key, other) AS (
    SELECT student_key, student_key FROM roster
    UNION SELECT student_key, there FROM reached JOIN links ON other = here
)
SELECT student_key, min(other) AS person_key, count(*) AS id_count FROM reached GROUP BY ALL
