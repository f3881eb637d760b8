SELECT * FROM ({{windowed(@1; @2; @3)}})
WHERE window_end <= (SELECT max(@2) FROM @1) - INTERVAL 5 SECOND
