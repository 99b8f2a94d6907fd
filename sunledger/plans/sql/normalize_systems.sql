WITH RECURSIVE {{pages}}, {{specs}}, {{typed_specs}}
SELECT * EXCLUDE (fetched_at) FROM typed_specs
