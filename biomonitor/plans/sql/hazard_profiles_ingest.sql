SELECT DISTINCT casrn, mammary_tumor_evidence, edc, genotoxicity,
       CASE WHEN isnan(u95_intake_mg_kg_d) THEN NULL ELSE u95_intake_mg_kg_d END AS u95_intake_mg_kg_d
FROM hazard_profiles
