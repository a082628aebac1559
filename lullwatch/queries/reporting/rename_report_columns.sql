SELECT * RENAME (
    website AS "URL", territory_uid AS "Code", finish_reason AS "Statut de la collecte",
    code_commune AS "code commune", nom_commune AS "Nom", department_name AS "Nom département",
    alert_ref AS "Id de l'alerte", report_date AS "Date de mise à jour")
FROM {{alert_report}}
