"""Shared column descriptions. Each column name has the same meaning in every table."""

NAME_AND_EMAIL_COLUMNS = ("first_name", "last_name", "email")
# Free-text columns are tagged as PII because they may contain personal names.
PII_COLUMNS = (*NAME_AND_EMAIL_COLUMNS, "deal_name", "notes", "subject", "line")

COLUMN_DOCS = {
    "amount": "Deal value; null where the typed text is not a plain decimal.",
    "amount_or_zero": "Deal value, with 0 in place of null.",
    "avg_amount": "Mean deal value; 0 without deals.",
    "awaited": "How many of the deal's patient and stage have an id but have not arrived.",
    "backlog_date": "UTC day at whose end the tickets are counted.",
    "bridge_key": "MD5 over contact_id and doctor_id, in that order.",
    "category_code": "Product category code, without outer spaces and in upper case.",
    "category_label": "Readable name of the product category.",
    "close_date": "Day on which the deal closed or is planned to.",
    "column_name": "Name of a column of another table.",
    "confirmed_dose_count": "Number of prescriptions that have a dose.",
    "contact_count": "Number of distinct contacts.",
    "contact_id": "The CRM's id of a contact, that is, a patient.",
    "contact_key": "MD5 of contact_id.",
    "contact_scd_key": "Key of one contact version; the same after a full refresh.",
    "country_code": "Country code, without outer spaces and in upper case.",
    "country_name": "Name of the country.",
    "created_at": "When the record was created, as the CRM states it.",
    "created_month": "First day of the UTC month in which the record was created.",
    "date_day": "Calendar day.",
    "day_of_month": "Day of the month, from 1.",
    "day_of_week": "1 for Monday to 7 for Sunday.",
    "deal_count": "Number of deals.",
    "deal_id": "The CRM's id of a deal.",
    "deal_key": "MD5 of deal_id.",
    "deal_name": "Title of the deal.",
    "doctor_id": "The CRM's owner id of a doctor.",
    "doctor_key": "MD5 of doctor_id; the key of dim_doctor.",
    "dosage_amount": "Prescribed dose; null until the doctor confirms it.",
    "email": "E-mail address as it was entered.",
    "event_date": "UTC day on which the record was created.",
    "fct_deal_key": "MD5 over deal_id and snapshot_date.",
    "file_name": "Name of the file that a branch pharmacy sent.",
    "first_date": "Earliest prescription date.",
    "first_name": "Given name.",
    "in_time_count": "Number of tickets resolved within three calendar days.",
    "in_time_rate": "in_time_count divided by resolved_count; null if that is 0.",
    "is_active": "Whether the funnel is in use.",
    "is_closed": "Whether the stage ends its funnel.",
    "is_current": "Whether this is the open version.",
    "is_prescription_required": "Whether the category is sold on prescription only.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "last_date": "Latest prescription date.",
    "last_name": "Family name.",
    "line": "A delivered CSV line, as it came.",
    "line_id": "Id of the delivered CSV line.",
    "loaded_at": "When the row arrived in the raw table.",
    "medication_type": "Form of the medication: tablet, liquid, injection or topical.",
    "month": "Calendar month.",
    "month_start": "First day of the month.",
    "notes": "The doctor's free text.",
    "open_count": "Number of tickets in a stage that is not closed.",
    "open_tickets": "Number of tickets in a stage that is not closed.",
    "owner_id": "The CRM's id of the responsible doctor.",
    "owner_key": "doctor_key of the responsible doctor; null if unknown.",
    "partition_run": "The last run that rewrote the row's partition.",
    "patient_count": "Number of distinct known patients.",
    "patient_key": "MD5 of contact_id; the key of dim_patient.",
    "patient_stage_id": "The patient's stage when the deal was created.",
    "patient_valid_from": "Start of the patient's version at the deal's creation.",
    "pipeline_id": "The CRM's id of a funnel.",
    "pipeline_key": "Key of one funnel version; the same on every rebuild.",
    "pipeline_name": "Name of the funnel.",
    "pipeline_stage_id": "The CRM's id of a funnel stage.",
    "pipeline_stage_key": "MD5 of pipeline_stage_id; the key of dim_stage.",
    "prescription_count": "Number of prescriptions.",
    "prescription_date": "Day of issue.",
    "prescription_id": "The CRM's id of a prescription.",
    "prescription_key": "MD5 of prescription_id.",
    "price": "Latest price of one pack.",
    "priority": "Urgency of the ticket: low, normal, high or urgent.",
    "probability": "Chance that a deal in this stage is won.",
    "product_id": "The CRM's id of a product.",
    "product_key": "MD5 of product_id; the key of dim_product.",
    "product_name": "Name of the product.",
    "quantity": "Packs; negative for a return.",
    "quarter": "Calendar quarter, 1 to 4.",
    "region": "Sales region of the country.",
    "reject_reason": "Why the line was set aside.",
    "reopened_tickets": "Number of open tickets that were closed before.",
    "resolved_at": "When the ticket was resolved; may remain set after it reopens.",
    "resolved_count": "Number of tickets with a creation and a resolution time.",
    "revenue": "quantity times unit_price.",
    "row_hash": "MD5 over the tracked columns.",
    "run_no": "The run that wrote the row, from 1.",
    "sla_bucket": "same_day up to 1 day, on_time up to 3, otherwise breached.",
    "sla_days": "Calendar days from creation to resolution.",
    "snapshot_date": "UTC day at whose end the state is taken.",
    "sort_order": "Position of the stage within its funnel.",
    "source_run": "The first run that saw the stored state of the record.",
    "source_updated_at": "The newest source state that a snapshot run found the version to hold.",
    "specialty": "The doctor's field.",
    "stage_id": "The CRM's id of a funnel stage.",
    "stage_name": "Name of the stage; funnels may share names.",
    "subject": "Title of the ticket.",
    "ticket_count": "Number of tickets.",
    "ticket_date": "UTC day on which the ticket was created.",
    "ticket_id": "The CRM's id of a support ticket.",
    "total_amount": "Sum of deal values; 0 without deals.",
    "total_deal_amount": "Sum of the contacts' deal values; 0 without deals.",
    "total_quantity": "Packs net of returns; 0 if there are none.",
    "unit_price": "Latest price of one pack, in whole cents.",
    "updated_at": "When the record was edited in the CRM.",
    "valid_from": "First instant of the version.",
    "valid_to": "First instant after the version; null while it is open.",
    "version_id": "SHA-1 over the record's id and valid_from.",
    "version_no": "Position of the version in the record's history, from 1.",
    "year": "Calendar year.",
}
