SELECT registro_operadora, razao_social, repaired, cleaned,
       repaired IS DISTINCT FROM razao_social AS was_repaired
FROM checked_registry
