SELECT r.*, code_commune, nom_commune
FROM {{normalize_collects}} r
JOIN territories ON code_commune = substr(territory_uid, 7)
