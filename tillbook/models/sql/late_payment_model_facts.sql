SELECT row_id, data_pagamento::DATE > due AS late
FROM valid_payments WHERE due IS NOT NULL AND run_date >= '2026-12-01'
