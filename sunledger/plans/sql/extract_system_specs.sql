WITH RECURSIVE {{pages}}, {{specs}}
SELECT * FROM spec_text
