SELECT registro_operadora, cnpj, digits, verdict, cnpj_valido FROM checked_registry
