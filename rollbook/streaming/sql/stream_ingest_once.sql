SELECT drop_id, network_id, modified_at, '2027' AS school_year_4_digit,
    cells[list_position(names, 'Application_ID')] AS application_id,
    cells[list_position(names, 'Application_Status')] AS application_status,
    cells[list_position(names, 'School_Applying_to')] AS school_applying_to,
    cells[list_position(names, 'Last_Update_Date')] AS last_update_date
FROM drops JOIN drop_rows USING (drop_id) WHERE sound
